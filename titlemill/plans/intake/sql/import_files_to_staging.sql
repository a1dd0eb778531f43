WITH ${imported}
SELECT drop_id, table_name, title, pdl_count, related AS top_related_titles FROM imported
