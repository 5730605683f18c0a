"""DuckDB SQL pieces from which the reference queries are assembled.

The reference queries state, in plain SQL over the same tables, what several
jobs must return; the tests run them in DuckDB and compare. They are written
for clarity, not speed. The pieces here are the definitions the jobs share:
tokens, the feature hash, character grams, profile weights, language choice
and the tree walk.
"""

from __future__ import annotations

# Tokens of labelled messages: lower-case, delete the label words in order,
# split on single spaces with Java's rules for empty tokens.
CLEAN = "replace(replace(replace(lower({text}), 'добре', ''), 'погано', ''), 'поганий', '')"


def tokens_expr(text: str) -> str:
    c = CLEAN.format(text=text)
    return (
        f"CASE WHEN {text} IS NULL THEN NULL WHEN {c} = '' THEN [''] "
        f"WHEN rtrim({c}, ' ') = '' THEN []::VARCHAR[] "
        f"ELSE string_split(rtrim({c}, ' '), ' ') END"
    )


def _mulmod(x: str, c: int) -> str:
    return f"((({x})::HUGEINT * {c}) % 4294967296)::BIGINT"


def _rotl(x: str, r: int) -> str:
    return f"(((({x})::HUGEINT * {2 ** r}) % 4294967296)::BIGINT + ({x}) // {2 ** (32 - r)})"


def bucket_ctes(tokens_table: str, num_features: int = 2000) -> str:
    """CTEs ending in ``token_bucket(token, bucket)`` for the distinct ``token`` of a table.

    32-bit MurmurHash3 of the UTF-8 bytes, seed 42: little-endian 4-byte
    blocks, then each trailing byte as its own sign-extended block; the
    bucket is the signed hash's non-negative remainder by ``num_features``.
    """
    k1 = _mulmod(_rotl(_mulmod("k", 3432918353), 15), 461845907)
    step = f"(({_mulmod(_rotl(f'xor(h, {k1})', 13), 5)} + 3864292196) % 4294967296)"
    return f"""
mm_bytes AS (
  SELECT token, octet_length(encode(token)) AS n,
         list_transform(range(octet_length(encode(token))),
                        lambda i: ('0x' || substr(hex(encode(token)), 2 * i + 1, 2))::BIGINT) AS b
  FROM (SELECT DISTINCT token FROM {tokens_table})
),
mm_blocks AS (
  SELECT token, n,
         list_transform(range(n // 4),
           lambda j: b[4 * j + 1] + b[4 * j + 2] * 256 + b[4 * j + 3] * 65536 + b[4 * j + 4] * 16777216)
         || list_transform(range((n // 4) * 4, n),
           lambda i: CASE WHEN b[i + 1] >= 128 THEN b[i + 1] + 4294967040 ELSE b[i + 1] END) AS blocks
  FROM mm_bytes
),
mm_h0 AS (
  SELECT token, n, list_reduce(blocks, lambda h, k: {step}, 42::BIGINT) AS h FROM mm_blocks
),
mm_h1 AS (SELECT token, xor(h, n) AS h FROM mm_h0),
mm_h2 AS (SELECT token, {_mulmod('xor(h, h >> 16)', 2246822507)} AS h FROM mm_h1),
mm_h3 AS (SELECT token, {_mulmod('xor(h, h >> 13)', 3266489909)} AS h FROM mm_h2),
mm_h4 AS (SELECT token, xor(h, h >> 16) AS h FROM mm_h3),
token_bucket AS (
  SELECT token,
         (((CASE WHEN h >= 2147483648 THEN h - 4294967296 ELSE h END) % {num_features}) + {num_features})
           % {num_features} AS bucket
  FROM mm_h4
)"""


def grams_expr(text: str) -> str:
    """All 1-3 character grams of padded words of the first 10,000 characters."""
    words = (
        f"list_filter(string_split(regexp_replace(substring({text}, 1, 10000), "
        f"'[^\\p{{L}}\\p{{M}}]+', ' ', 'g'), ' '), lambda w: w <> '')"
    )
    per_word = (
        "flatten(list_transform([1, 2, 3], lambda n: list_transform("
        "range(1, length(' ' || w || ' ') - n + 2), lambda i: substring(' ' || w || ' ', i, n))))"
    )
    return f"list_filter(flatten(list_transform({words}, lambda w: {per_word})), lambda g: g <> ' ')"


# Gram weights of the stored profiles: round(1e6 * ln(1 + p / 5e-5)), p = freq / total of its length.
PROFILE_WEIGHTS = """
profile_entries AS (
  SELECT name AS lang, unnest(map_keys(freq)) AS gram, unnest(map_values(freq)) AS freq, n_words
  FROM lang_profiles
),
weights AS (
  SELECT lang, gram,
         round(1000000 * ln(1 + (freq / n_words[length(gram)]) / 0.00005))::BIGINT AS weight
  FROM profile_entries
  WHERE n_words[length(gram)] IS NOT NULL AND n_words[length(gram)] <> 0
)"""


def detect_ctes(texts: str, key: str, weights: str = "weights") -> str:
    """CTEs ending in ``detected(<key columns>, lang)`` for rows of ``texts`` with a ``text`` column."""
    return f"""
det_grams AS (SELECT {key}, unnest({grams_expr('text')}) AS gram FROM {texts} WHERE text IS NOT NULL),
det_scores AS (
  SELECT {key}, w.lang, sum(w.weight) AS score
  FROM det_grams g JOIN {weights} w ON g.gram = w.gram GROUP BY ALL
),
det_best AS (
  SELECT * FROM (
    SELECT {key}, lang, row_number() OVER (PARTITION BY {key} ORDER BY score DESC, lang) AS r FROM det_scores
  ) WHERE r = 1
),
detected AS (
  SELECT t.{key.replace(', ', ', t.')}, coalesce(b.lang, 'unknown') AS lang
  FROM {texts} t LEFT JOIN det_best b USING ({key})
)"""


# The saved model as flat nodes.
NODES = """
nodes AS (
  SELECT DISTINCT tree_id, tree_weight, node.id AS node_id, node.prediction AS prediction,
         node.leftChild AS left_child, node.rightChild AS right_child,
         node.split.featureIndex AS feature, node.split.leftCategoriesOrThreshold[1] AS threshold
  FROM gbt_nodes
)"""


def tree_margin_ctes(texts: str, key: str) -> str:
    """CTEs ending in ``margins(<key>, margin_tree, tree_id)`` and ``predicted(<key>, prediction)``.

    ``texts`` has a unique ``key`` column and a non-null ``text``. Each row is
    walked through every tree with a recursive CTE, looking features up in
    its token counts per bucket.
    """
    return f"""
tm_tokens AS (SELECT {key}, unnest({tokens_expr('text')}) AS token FROM {texts}),
{bucket_ctes('tm_tokens')},
tm_tf AS (
  SELECT {key}, bucket, count(*) AS tf FROM tm_tokens JOIN token_bucket USING (token) GROUP BY ALL
),
{NODES},
walk AS (
  SELECT t.{key}, n.tree_id, 0 AS node_id FROM {texts} t, (SELECT DISTINCT tree_id FROM nodes) n
  UNION ALL
  SELECT w.{key}, w.tree_id,
         CASE WHEN coalesce(f.tf, 0) <= n.threshold THEN n.left_child ELSE n.right_child END
  FROM walk w
  JOIN nodes n ON n.tree_id = w.tree_id AND n.node_id = w.node_id
  LEFT JOIN tm_tf f ON f.{key} = w.{key} AND f.bucket = n.feature
  WHERE n.left_child <> -1
),
margins AS (
  SELECT w.{key}, w.tree_id, n.tree_weight * n.prediction AS out
  FROM walk w JOIN nodes n ON n.tree_id = w.tree_id AND n.node_id = w.node_id
  WHERE n.left_child = -1
),
predicted AS (
  SELECT {key}, CASE WHEN sum(out) > 0 THEN 1.0 ELSE 0.0 END AS prediction FROM margins GROUP BY {key}
)"""
