"""Models trained on the catalogue: ratings, helpfulness, product groups, links and anomalous reviewer behavior."""
