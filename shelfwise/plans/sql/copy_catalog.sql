-- uses: profile_catalog
SELECT DISTINCT table_name, row_count FROM profile_catalog
