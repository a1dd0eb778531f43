-- What cutting top_related_titles at every comma gives.
CASE
    WHEN trim(top_related_titles, '{}') != ''
    THEN [trim(piece, '"') FOR piece IN string_split(trim(top_related_titles, '{}'), ',')]
    ELSE []
END
