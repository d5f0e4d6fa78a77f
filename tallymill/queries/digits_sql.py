"""DuckDB reference SQL for digit image preprocessing."""

IS_COMPLETE = "coalesce(len(pixels) = 784 AND list_count(pixels) = 784, false)"

NORMALISED_IMAGES = f"""
SELECT image_id, split_name, label,
    list_transform(pixels, lambda pixel: ((pixel / 255 - 0.1307) / 0.3081)::FLOAT) AS features
FROM digit_images
WHERE {IS_COMPLETE}
"""

PIXEL_STATS = f"""
WITH faults AS (
    SELECT split_name, count(*) AS image_count, count(*) FILTER (NOT {IS_COMPLETE}) AS bad_pixel_count,
        count(*) FILTER (label IS NULL OR label NOT BETWEEN 0 AND 9) AS bad_label_count
    FROM digit_images
    GROUP BY split_name
), moments AS (
    SELECT split_name, avg(pixel) / 255 AS pixel_mean, stddev_pop(pixel / 255) AS pixel_stddev
    FROM (SELECT split_name, unnest(pixels) AS pixel FROM digit_images WHERE {IS_COMPLETE})
    GROUP BY split_name
)
SELECT * FROM faults LEFT JOIN moments USING (split_name)
"""

FIRST_IMAGES = """
SELECT split_name, row_number() OVER (PARTITION BY split_name ORDER BY image_id) - 1 AS sample_no, image_id, label
FROM digit_images
QUALIFY sample_no < CASE split_name WHEN 'train' THEN 500 WHEN 'test' THEN 100 END
"""

EVALUATION_BATCHES = f"""
WITH batched AS (
    SELECT image_id, label, (row_number() OVER (ORDER BY image_id) - 1) // 512 AS batch_no
    FROM digit_images
    WHERE split_name = 'test' AND {IS_COMPLETE} AND label BETWEEN 0 AND 9
)
SELECT batch_no, count(*)::INTEGER AS sample_count, list(image_id ORDER BY image_id) AS image_ids,
    list(label ORDER BY image_id) AS labels
FROM batched
GROUP BY batch_no
"""
