SELECT DISTINCT barcode, description FROM stg_items
