WITH worded AS (
    SELECT is_item, id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), item_windows AS (
    SELECT id AS item_id, width,
           unnest([array_to_string(words[i:i + width - 1], ' ')
                   FOR i IN range(1, len(words) - width + 2)]) AS phrase
    FROM (SELECT *, least(len(words), 10) AS width FROM worded WHERE is_item AND len(words) > 0)
), doc_words AS (
    SELECT id AS doc_id, unnest(range(len(words))) AS place, unnest(words) AS word
    FROM worded WHERE NOT is_item
), doc_windows AS (
    SELECT doc_id, place, width, array_to_string(ahead[1:width], ' ') AS phrase
    FROM (SELECT doc_id, place,
                 list(word) OVER (PARTITION BY doc_id ORDER BY place
                                  ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
          FROM doc_words),
         (SELECT DISTINCT width FROM item_windows)
), hits AS (
    SELECT doc_id, count(DISTINCT hit) AS n_hit, list_sort(list(DISTINCT item_id::VARCHAR)) AS items
    FROM (SELECT doc_id, item_id, unnest(range(place, place + width)) AS hit
          FROM doc_windows JOIN item_windows USING (width, phrase))
    GROUP BY doc_id
)
SELECT id AS doc_id,
       len(words) AS n_words,
       coalesce(n_hit, 0) AS n_hit,
       coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       n_hit IS NOT NULL AS contaminated
FROM worded LEFT JOIN hits ON id = doc_id
WHERE NOT is_item
