-- The last ten messages of each conversation, oldest first, user text stripped.
WITH k AS (
  SELECT *, row_number() OVER (PARTITION BY conv_id ORDER BY turn DESC NULLS LAST, role ASC NULLS LAST, text ASC NULLS LAST) AS rn FROM conversations
  QUALIFY rn <= 10
)
SELECT conv_id, (count(*) OVER (PARTITION BY conv_id) - rn + 1)::INT AS position, turn, role,
       CASE WHEN role = 'user' THEN regexp_replace(text, '^\s+|\s+$', '', 'g') ELSE text END AS text
FROM k
