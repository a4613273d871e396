"""A Merkle manifest of a dataset: one root hash, and for each document a proof that it belongs to it.

Documents are leaves. Within a language they ascend by doc_id, and every eight consecutive hashes
become the hash of their concatenation, level by level, until one is left. The languages' hashes
form a tree of the same kind above them. All levels are stored as rows of runs: the hashes of up to
eight neighbours, with a link to the run that holds their own hash.

A recursive query checks documents. Each climbs from its leaf to the root along those links: at
every run it folds its hash into those of its neighbours, and adds them to its proof. A document
whose text has changed since arrives at another root. Leaves of one run have the same way up and
the same neighbours there, so they climb together, in one row with a hash for each.

There are about log8 of the number of documents levels. Only one row for each language passes
through the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.numbering import numbered

WIDTH = 8  # hashes in a run
ROW_LIMIT = "spark.sql.cteRecursionRowLimit"
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
RUN = "run string, up string, place int, hashes binary"

# Hashes are kept as 32 bytes each, and are hashed again as hexadecimal text.
CLIMB = """
WITH RECURSIVE climb (run, step, up, place, folded, beside) AS (
    SELECT run, 0, up, place, folded, X'' FROM {leaves}
    UNION ALL
    SELECT c.run, c.step + 1, r.up, r.place,
           transform(c.folded, x -> unhex(sha2(lower(hex(concat(substr(r.hashes, 1, 32 * c.place), x, substr(r.hashes, 32 * c.place + 33)))), 256))),
           concat(substr(r.hashes, 1, 32 * c.place), substr(r.hashes, 32 * c.place + 33))
    FROM climb c JOIN {runs} r ON c.up = r.run
)
SELECT run, max_by(folded, step) AS folded,
       array_join(transform(sort_array(collect_list(struct(step, beside))), x -> lower(hex(x.beside))), '') AS above
FROM climb GROUP BY run
"""


def leaf_hash(text: Column) -> Column:
    """Hash of a document's fields; each is written with its length, so that no two documents read alike."""
    fields = [text if name == "text" else F.col(name).cast("string") for name in FIELDS]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(f).cast("string"), F.lit(":"), f), F.lit("-")) for f in fields]), 256)


def _run_id(tree: Column, level: int, number: Column) -> Column:
    return F.concat_ws("/", tree.cast("string"), F.lit(str(level)), number.cast("string"))


def _tree(nodes: DataFrame, sizes: dict[int, int], links: dict[int, tuple[str, int]]) -> tuple[DataFrame | None, DataFrame]:
    """All runs above ``nodes`` (tree, at, hash), and what is left at the top: (tree, hash).

    ``sizes`` counts the nodes of each tree. ``links`` says where a tree's top hash goes: the run
    and its place there.
    """
    spark, runs, tops, level = nodes.sparkSession, None, [], 0
    names = spark.createDataFrame([(t, *links.get(t, (None, None))) for t in sizes], "tree int, top_up string, top_place int")
    while True:
        done = [t for t, n in sizes.items() if n == 1]
        tops.append(nodes.where(F.col("tree").isin(done)).select("tree", "hash"))
        sizes = {t: -(-n // WIDTH) for t, n in sizes.items() if n > 1}
        if not sizes:
            break
        run = nodes.where(F.col("tree").isin(list(sizes))).groupBy("tree", F.expr(f"at div {WIDTH}").alias("at")).agg(
            F.array_join(F.transform(F.sort_array(F.collect_list(F.struct(F.col("at").alias("i"), "hash"))), lambda x: x["hash"]), "").alias("hashes"))
        last = F.col("tree").isin([t for t, n in sizes.items() if n == 1])
        run = run.join(F.broadcast(names), "tree").select(
            "tree", "at", "hashes", _run_id(F.col("tree"), level, F.col("at")).alias("run"),
            F.when(last, F.col("top_up")).otherwise(_run_id(F.col("tree"), level + 1, F.expr(f"at div {WIDTH}"))).alias("up"),
            F.when(last, F.col("top_place")).otherwise(F.expr(f"at % {WIDTH}")).cast("int").alias("place"),
        ).checkpoint()
        rows = run.select("run", "up", "place", F.unhex("hashes").alias("hashes"))
        runs = rows if runs is None else runs.union(rows)
        nodes = run.select("tree", "at", F.sha2("hashes", 256).alias("hash"))
        level += 1
    top = tops[0]
    for more in tops[1:]:
        top = top.union(more)
    return runs, top


def verified_documents(documents: DataFrame, now: Column) -> DataFrame:
    """Checks each row of ``documents`` (doc_id, source, lang, n_chars, text) against the manifest of all.

    ``now`` is the text as it is found today, an expression over those columns. Returns doc_id,
    leaf, subroot (of its language), root, proof_sha256 (hash of its proof), folded_root (where
    the text of today leads) and verified (whether that is the root).

    Nulls are hashed as such, so a null and an empty text differ. A null language has a tree of its
    own, before the others. Rows that share a doc_id are leaves of their own, in the order of their
    hashes. Other columns are ignored. An empty table gives an empty result.
    """
    spark = documents.sparkSession
    leaves = documents.select("doc_id", "lang", leaf_hash(F.col("text")).alias("hash"), leaf_hash(now).alias("now")).checkpoint()
    counts = {r["lang"]: r["n"] for r in leaves.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    langs = sorted(counts, key=lambda x: (x is not None, (x or "").encode()))
    if not langs:
        return leaves.select("doc_id", *[F.col("hash").alias(c) for c in ("leaf", "subroot", "root", "proof_sha256", "folded_root")], F.lit(True).alias("verified"))
    trees = F.broadcast(spark.createDataFrame([(i, x) for i, x in enumerate(langs)], "tree int, of string"))
    leaves = leaves.join(trees, F.col("lang").eqNullSafe(F.col("of"))).drop("lang", "of")
    leaves = numbered(leaves, "tree", ["doc_id", "hash", "now"], "at")
    first = leaves.groupBy("tree", F.expr(f"at div {WIDTH}").alias("at")).agg(
        F.sort_array(F.collect_list(F.struct(F.col("at").alias("i"), "doc_id", F.unhex("hash").alias("hash"), F.unhex("now").alias("now")))).alias("leaves"))
    first = first.withColumn("run", F.concat_ws("/", "tree", "at")).checkpoint()

    lone = F.col("tree").isin([i for i, x in enumerate(langs) if counts[x] == 1])  # such a leaf is its language's hash
    text = lambda hashes: F.array_join(F.transform(hashes, lambda x: F.lower(F.hex(x))), "")
    own = text(F.col("leaves.hash"))
    others = lambda i: (F.substring(own, F.lit(1), 64 * i), F.substring(own, 64 * i + 65, F.length(own)))
    fold = lambda x, i: F.when(lone, x["now"]).otherwise(F.unhex(F.sha2(F.concat(others(i)[0], F.lower(F.hex(x["now"])), others(i)[1]), 256)))
    nodes = first.select("tree", "at", F.when(lone, own).otherwise(F.sha2(own, 256)).alias("hash"))

    top = len(langs)  # the tree over all languages
    links = {i: (f"{top}/0/{i // WIDTH}", i % WIDTH) for i in range(len(langs))} if len(langs) > 1 else {}
    sizes = {i: -(-counts[x] // WIDTH) for i, x in enumerate(langs)}
    runs, subroots = _tree(nodes, sizes, links)
    subroots = subroots.checkpoint()
    top_runs, root = _tree(subroots.select(F.lit(top).alias("tree"), F.col("tree").alias("at"), "hash"), {top: len(langs)}, {})
    root = root.first()["hash"]
    stored = spark.createDataFrame([], RUN)
    for more in (runs, top_runs):
        stored = stored if more is None else stored.union(more)

    single = F.col("tree").isin([i for i, n in sizes.items() if n == 1])
    names = spark.createDataFrame([(i, *links.get(i, (None, None))) for i in sizes], "of int, top_up string, top_place int")
    start = first.join(F.broadcast(names), F.col("tree") == F.col("of")).select(
        "run", F.transform("leaves", fold).alias("folded"),
        F.when(single, F.col("top_up")).otherwise(_run_id(F.col("tree"), 0, F.expr(f"at div {WIDTH}"))).alias("up"),
        F.when(single, F.col("top_place")).otherwise(F.expr(f"at % {WIDTH}")).cast("int").alias("place"))
    limit = spark.conf.get(ROW_LIMIT)
    spark.conf.set(ROW_LIMIT, "-1")  # a row for each run of leaves and level
    try:
        climbed = spark.sql(CLIMB, leaves=start, runs=stored).checkpoint()
    finally:
        spark.conf.set(ROW_LIMIT, limit)

    subroots = F.broadcast(subroots.select(F.col("tree").alias("of"), F.col("hash").alias("subroot")))
    proof = lambda i: F.sha2(F.concat(*others(i), F.col("above")), 256)
    found = F.transform("leaves", lambda x, i: F.struct(
        x["doc_id"].alias("doc_id"), F.lower(F.hex(x["hash"])).alias("leaf"), proof(i).alias("proof_sha256"),
        F.lower(F.hex(F.get("folded", i))).alias("folded_root")))
    return first.join(climbed, "run").join(subroots, F.col("tree") == F.col("of")).select("subroot", F.explode(found).alias("x")).select(
        "x.doc_id", "x.leaf", "subroot", F.lit(root).alias("root"), "x.proof_sha256", "x.folded_root",
        (F.col("x.folded_root") == F.lit(root)).alias("verified"))


def tampering_report(spark: SparkSession, tables: str) -> DataFrame:
    """Proofs of all documents, where a third of them are checked with a text that has lost its capitals."""
    changed = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    text = F.when(changed, F.translate("text", UPPER, LOWER)).otherwise(F.col("text"))
    return verified_documents(spark.read.parquet(f"{tables}/documents.parquet"), text)
