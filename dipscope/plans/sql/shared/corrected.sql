-- The sales after corrections, with the winning correction of each changed row.
winners AS (
    SELECT * FROM sales_corrections
    WHERE is_deleted OR (
        date IS NOT NULL AND week IS NOT NULL AND region IS NOT NULL AND store_id IS NOT NULL
        AND category IS NOT NULL AND product_name IS NOT NULL AND shift IS NOT NULL
        AND units_sold IS NOT NULL AND unit_price IS NOT NULL AND revenue IS NOT NULL
        AND cost IS NOT NULL
    )
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY corrected_at DESC, correction_id DESC) = 1
),
corrected AS (
    SELECT * FROM sales_transactions ANTI JOIN winners USING (id)
    UNION ALL BY NAME
    SELECT * EXCLUDE (corrected_at, is_deleted) FROM winners WHERE NOT is_deleted
)
