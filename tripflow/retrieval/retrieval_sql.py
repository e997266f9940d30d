"""Expected-result SQL (DuckDB dialect) for token features, retrieval and prompts."""

_QTOK = "regexp_extract_all(lower(question), '[\\p{L}\\p{N}]+')"

QUESTION_TOKEN_FEATURES_SQL = f"""
WITH t AS (SELECT question_id, {_QTOK} AS t FROM kb_questions)
SELECT question_id,
       CASE WHEN len(t) < 2 THEN CAST([] AS VARCHAR[])
            ELSE list_transform(range(1, len(t)), lambda i: t[i] || ' ' || t[i + 1]) END AS bigrams,
       list_sort(list_distinct(t)) AS token_set, CAST(len(t) AS INTEGER) AS token_count
FROM t
"""

_TERMS = """
SELECT {id}, tok AS token, count(*) AS tf
FROM (SELECT {id}, unnest(regexp_extract_all(lower({text}), '[\\p{{L}}\\p{{N}}]+')) AS tok FROM {table})
GROUP BY 1, 2
"""

ARTICLE_RETRIEVAL_SQL = f"""
WITH qt AS ({_TERMS.format(id='question_id', text='question', table='kb_questions')}),
art AS ({_TERMS.format(id='doc_id', text='body', table='kb_articles')}),
qn AS (SELECT question_id, sqrt(sum(tf * tf)) AS n FROM qt GROUP BY 1),
an AS (SELECT doc_id, sqrt(sum(tf * tf)) AS n FROM art GROUP BY 1),
dots AS (SELECT question_id, doc_id, sum(qt.tf * art.tf) AS dot FROM qt JOIN art USING (token) GROUP BY 1, 2),
pairs AS (
  SELECT q.question_id, a.doc_id,
         coalesce(d.dot / (qn.n * an.n), 0.0) AS score
  FROM kb_questions q CROSS JOIN kb_articles a
  LEFT JOIN dots d ON d.question_id = q.question_id AND d.doc_id = a.doc_id
  LEFT JOIN qn ON qn.question_id = q.question_id
  LEFT JOIN an ON an.doc_id = a.doc_id
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY question_id ORDER BY score DESC, doc_id) AS rank FROM pairs
)
SELECT question_id, CAST(rank AS INTEGER) AS rank, doc_id, score FROM ranked WHERE rank <= 3
"""

ANSWER_PROMPTS_SQL = f"""
WITH hits AS ({ARTICLE_RETRIEVAL_SQL}),
ctx AS (
  SELECT h.question_id, string_agg(a.body, chr(10) || chr(10) ORDER BY h.rank) AS context
  FROM hits h JOIN kb_articles a USING (doc_id) GROUP BY 1
)
SELECT q.question_id,
       CASE WHEN c.context IS NULL
            THEN 'Answer using only the context below.' || chr(10) || chr(10) || 'Question: ' || q.question
            ELSE 'Answer using only the context below.' || chr(10) || chr(10) || 'Context:' || chr(10) || c.context
                 || chr(10) || chr(10) || 'Question: ' || q.question END AS prompt
FROM kb_questions q LEFT JOIN ctx c USING (question_id)
"""

RELATED_ARTICLES_SQL = f"""
WITH art AS ({_TERMS.format(id='doc_id', text='body', table='kb_articles')}),
an AS (SELECT doc_id, sqrt(sum(tf * tf)) AS n FROM art GROUP BY 1),
dots AS (SELECT a.doc_id, b.doc_id AS other, sum(a.tf * b.tf) AS dot FROM art a JOIN art b USING (token) GROUP BY 1, 2),
pairs AS (
  SELECT a.doc_id, b.doc_id AS other, coalesce(dot / (an.n * bn.n), 0.0) AS score
  FROM kb_articles a JOIN kb_articles b ON a.doc_id <> b.doc_id
  LEFT JOIN dots d ON d.doc_id = a.doc_id AND d.other = b.doc_id
  LEFT JOIN an ON an.doc_id = a.doc_id LEFT JOIN an bn ON bn.doc_id = b.doc_id
), ranked AS (SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY score DESC, other) AS rank FROM pairs)
SELECT doc_id, CAST(rank AS INTEGER) AS rank, other AS related_doc_id, score FROM ranked WHERE rank <= 3
"""
