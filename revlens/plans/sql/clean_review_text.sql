SELECT Id,
       regexp_replace(lower(coalesce(Text, '')), '[^a-z\t-\r\x1c-\x1f\x85\p{Z}]', '', 'g') AS clean_text
FROM reviews
