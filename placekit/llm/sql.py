"""DuckDB reference SQL for two of the corpus queries. Assumes well-formed input rows."""

LARGEST_INNER_PRODUCTS = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS v FROM embeddings
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.v, c.v)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id != c.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id,
       row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id,
       score
FROM scores
QUALIFY rank <= 5
"""

MAXIMAL_CONVERSATIONS = """
WITH chats AS (
    SELECT conv_id,
           list('<|im_start|>' || role || chr(10) || text || '<|im_end|>' || chr(10) ORDER BY turn)
               AS rendered
    FROM conversations
    GROUP BY conv_id
), prefixes AS (
    SELECT unnest(list_transform(range(1, len(rendered)), lambda n: rendered[1:n])) AS rendered
    FROM chats
)
SELECT min(conv_id) AS conv_id, len(rendered)::INT AS turns, array_to_string(rendered, '') AS text
FROM chats ANTI JOIN prefixes USING (rendered)
GROUP BY rendered
"""
