-- Pixel bytes as doubles for rows holding one whole image.
SELECT image_id, shard, row_in_shard, label, list_transform(range(3072), lambda i: CAST(CAST(('0x' || substr(h, 2 * i + 1, 2)) AS INTEGER) AS DOUBLE)) AS features
FROM (SELECT image_id, shard, row_in_shard, label, hex(pixels) AS h
      FROM image_shards WHERE octet_length(pixels) = 3072)
