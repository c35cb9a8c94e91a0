-- The trie of turn_lists, a table of conv_id and turns, with every prefix kept whole.
WITH members AS (
    SELECT conv_id, depth, turns[1:depth] AS prefix, depth = len(turns) AS ends_here
    FROM (SELECT *, unnest(range(len(turns) + 1)) AS depth FROM turn_lists)
),
nodes AS (
    SELECT prefix, depth, min(conv_id) AS conv_id, count(*) AS n_convs, bool_and(ends_here) AS is_leaf,
           coalesce(len(regexp_extract_all(prefix[-1].text, '[^\x20\x09-\x0D]+')), 0) AS n_words,
           sha256(coalesce(string_agg(conv_id, ',' ORDER BY conv_id) FILTER (ends_here), '')) AS ends_sha256
    FROM members GROUP BY prefix, depth
),
subtrees AS (
    SELECT prefix[1:top] AS prefix, count(*) FILTER (depth = top + 1) AS n_children,
           count(*) FILTER (is_leaf) AS n_leaves, CAST(sum((n_convs - 1) * n_words) AS BIGINT) AS saved_tokens
    FROM (SELECT *, unnest(range(depth + 1)) AS top FROM nodes) GROUP BY 1
)
SELECT node.conv_id, node.depth, parent.conv_id AS parent_conv_id, node.n_convs, n_children, n_leaves, saved_tokens,
       node.ends_sha256
FROM nodes node
JOIN subtrees ON subtrees.prefix = node.prefix
LEFT JOIN nodes parent ON parent.prefix = array_pop_back(node.prefix) AND parent.depth = node.depth - 1
