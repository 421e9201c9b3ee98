SELECT * FROM stg_items WHERE barcode IN (SELECT barcode FROM stg_brands WHERE top_brand)
