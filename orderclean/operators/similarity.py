"""Near-duplicate review texts by MinHash with banding, verified exactly.

Tokens are maximal runs of Unicode letters or digits, lower-cased; shingles are the distinct runs of
three consecutive tokens; similarity is the Jaccard index of two shingle sets.

Plan:

1. Reviews with identical shingle sets are grouped under one signature, so every later step works
   on distinct sets and identical texts never multiply candidate pairs.
2. Each distinct set gets ``BANDS * ROWS`` MinHash values: its shingle hashes are exploded and
   one aggregation takes, per set, the minimum of each of the seeded hash functions.  Each set is
   then emitted once per band under the hash of that band's values.
3. A set goes by the lowest id that has it.  Sets sharing a band bucket become candidate pairs; each candidate pair is verified with the exact
   Jaccard index of the two shingle sets, so every reported pair is true and carries its exact value.
4. Verified set pairs, and the pairs inside one signature (similarity 1), are expanded to review ids.

With 20 bands of 5 rows a pair at similarity 0.8 becomes a candidate with probability above 0.999.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderclean.functions.text import db_text_key
from orderclean.session import cut_lineage, new_run_dir
from orderclean.sources.writes import write_and_read

TOKEN = r"[\p{L}\p{Nd}]+"
SHINGLE_SIZE = 3
# At each token start of a space-joined token string, capture the next three tokens.
SHINGLE_AT_TOKEN_START = r"(?<=^| )(?=(" + " ".join([r"\S+"] * SHINGLE_SIZE) + "))"
BANDS = 20
ROWS = 5
THRESHOLD = 0.8


def shingles(text: Column) -> Column:
    """The distinct runs of three consecutive lower-cased tokens of ``text``; empty if it has fewer
    than three tokens.

    Tokens are joined by single spaces and lower-cased in one call (tokens hold no spaces, so this
    equals lower-casing each token); a zero-width match at every token start then captures the next
    three tokens.  Only built-in, code-generated string functions run per row.
    """
    joined = F.lower(F.array_join(F.regexp_extract_all(text, F.lit(TOKEN), 0), " "))
    return F.array_distinct(F.regexp_extract_all(joined, F.lit(SHINGLE_AT_TOKEN_START), 1))


def near_duplicate_pairs(docs: DataFrame, id_col: str, text_col: str, threshold: float = THRESHOLD) -> DataFrame:
    """Pairs (id_a < id_b) of distinct ids whose texts have shingle-set Jaccard similarity >= threshold."""
    one_per_id = docs.select(id_col, text_col).filter(F.col(id_col).isNotNull()).dropDuplicates([id_col])
    with_sets = one_per_id.select(F.col(id_col).alias("id"), F.array_sort(shingles(F.col(text_col))).alias("sh"))
    with_sets = with_sets.filter(F.size("sh") > 0)
    # Tokenising is the costly step and its result feeds several branches, so it runs once and is
    # checkpointed.
    members = cut_lineage(with_sets.select("id", F.sha2(F.array_join("sh", "\u0001"), 256).alias("sig"), "sh"))

    # One number takes far less room in the many band rows than a signature.
    sets = members.groupBy("sig").agg(F.min("id").alias("set"), F.first("sh").alias("sh"))
    per_shingle = sets.select("sig", "set", F.explode("sh").alias("s")).select("sig", "set", F.xxhash64("s").alias("h"))
    mins = per_shingle.groupBy("sig", "set").agg(*[F.min(F.xxhash64("h", F.lit(i))).alias(f"m{i}") for i in range(BANDS * ROWS)])
    hashed = mins.select("set", F.array(*[F.col(f"m{i}") for i in range(BANDS * ROWS)]).alias("mh"))
    buckets = F.array(*[F.xxhash64(F.lit(b), F.slice("mh", b * ROWS + 1, ROWS)) for b in range(BANDS)])
    banded = hashed.select("set", F.explode(buckets).alias("bucket"))
    a = banded.select(F.col("set").alias("set_a"), "bucket")
    b = banded.select(F.col("set").alias("set_b"), "bucket")
    candidates = a.join(b, "bucket").filter(F.col("set_a") < F.col("set_b")).select("set_a", "set_b").distinct()
    # Candidates and their shingles are written: Spark then sees how few they mostly are, and does not shuffle all shingles for them.
    run = new_run_dir(docs.sparkSession, "similar_texts")
    candidates = write_and_read(candidates, f"{run}/candidates")
    paired = candidates.select(F.col("set_a").alias("id")).unionByName(candidates.select(F.col("set_b").alias("id"))).distinct()
    texts = write_and_read(members.select("id", "sh").join(paired, "id", "left_semi"), f"{run}/shingles")

    sa = texts.select(F.col("id").alias("set_a"), F.col("sh").alias("sh_a"))
    sb = texts.select(F.col("id").alias("set_b"), F.col("sh").alias("sh_b"))
    verified = candidates.join(sa, "set_a").join(sb, "set_b")
    inter = F.size(F.array_intersect("sh_a", "sh_b"))
    union = F.size("sh_a") + F.size("sh_b") - inter
    sim = (inter / union).cast("double")
    similar_sets = verified.select("set_a", "set_b", sim.alias("similarity")).filter(F.col("similarity") >= threshold)

    of_set = members.select("id", "sig").join(members.groupBy("sig").agg(F.min("id").alias("set")), "sig")
    ma = of_set.select(F.col("set").alias("set_a"), F.col("id").alias("id_1"))
    mb = of_set.select(F.col("set").alias("set_b"), F.col("id").alias("id_2"))
    across = similar_sets.join(ma, "set_a").join(mb, "set_b").select("id_1", "id_2", "similarity")
    inside = (
        ma.join(mb, F.col("set_a") == F.col("set_b"))
        .filter(F.col("id_1") < F.col("id_2"))
        .select("id_1", "id_2", F.lit(1.0).alias("similarity"))
    )
    pairs = across.unionByName(inside)
    return pairs.select(
        F.least("id_1", "id_2").alias(f"{id_col}_a"),
        F.greatest("id_1", "id_2").alias(f"{id_col}_b"),
        "similarity",
    )


def identical_texts(rows: DataFrame, id_col: str, text: str) -> DataFrame:
    """(id, first id, group size) of rows whose text, as the shop's database compares it, has several ids.

    The output has at most one row per id.  Null and empty texts are left out.
    """
    texts = rows.filter((F.length(text) > 0) & F.col(id_col).isNotNull()).select(id_col, db_text_key(text).alias("__text"))
    groups = texts.groupBy("__text").agg(F.min(id_col).alias(f"first_{id_col}"), F.count_distinct(id_col).alias("group_size")).filter("group_size > 1")
    return texts.join(cut_lineage(groups), "__text").select(id_col, f"first_{id_col}", "group_size").distinct()
