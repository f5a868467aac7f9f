-- Pixel values in channel-last order.
SELECT image_id,
       list_transform(range(3072), lambda i:
         CAST(CAST(('0x' || substr(h, 2 * ((i % 3) * 1024 + i // 3) + 1, 2)) AS INTEGER) AS DOUBLE)) AS features
FROM (SELECT image_id, hex(pixels) AS h FROM image_shards WHERE octet_length(pixels) = 3072)
