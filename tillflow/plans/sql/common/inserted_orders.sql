-- uses: order_images
SELECT *, CAST(create_time AS DATE) AS create_date
FROM order_images
WHERE op = 'INSERT' AND create_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY entry_id DESC, row_no DESC) = 1
