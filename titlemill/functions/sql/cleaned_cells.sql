-- The columns title, pdl_count and related, from raw_title, raw_count and the list raw_cells.
CASE
    WHEN raw_title NOT IN ${missing_markers} AND regexp_matches(lower(raw_title), '[a-z0-9]')
    THEN regexp_replace(
        regexp_replace(lower(raw_title), ${padding}, '', 'g'), '[^a-z0-9${white_space}]', '', 'g'
    )
    ELSE 'no data'
END AS title,
try_cast(
    regexp_extract(raw_count, '^[${white_space}]*([+-]?[0-9]+)(\.0)?[${white_space}]*$', 1) AS int
) AS pdl_count,
[
    regexp_replace(lower(cell), ${padding}, '', 'g')
    FOR cell IN raw_cells IF cell NOT IN ${missing_markers}
] AS related
