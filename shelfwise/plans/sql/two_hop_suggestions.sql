-- uses: links
SELECT a.src AS product_id,
       (row_number() OVER (PARTITION BY a.src ORDER BY count(DISTINCT a.dst) DESC, b.dst))::INTEGER AS place,
       b.dst AS suggested_id, count(DISTINCT a.dst) AS path_count
FROM links a
JOIN links b ON b.src = a.dst AND b.dst <> a.src
ANTI JOIN links direct ON direct.src = a.src AND direct.dst = b.dst
GROUP BY a.src, b.dst
QUALIFY place <= 5
