"""Quality rules: text statistics, fixed limits and robust multivariate outliers.

Documents that pass the fixed limits are compared with others of their language and
source.  A minimum-covariance-determinant estimate says what is usual there: the mean
and covariance of those three quarters of the group that lie closest together, unswayed
by the outliers themselves.  The search starts from several subsets and keeps the one that leads to
the least determinant.  Documents far from the estimate by Mahalanobis distance are rejected.
Each group's estimate leans on that of its language over all sources, and this one on that of all
documents: the fewer documents a group has, the more.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from pavemap.llm.store import stored
from pavemap.llm.words import WHITESPACE, ngram_hashes, slices, span_hashes, utf8_buffer, word_spans
from pavemap.runtime import ensure_on_executors

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True
STATS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
WINDOW = 5

# Each feature with the standard deviation below which differences in it mean nothing.
FEATURES = {"f_words": 0.25, "f_length": 0.1, "f_symbols": 0.05, "f_lines": 0.05, "f_repeats": 0.1}
CORE = 0.75
CORE_FACTOR = 1.412  # makes the covariance of the central 75% of a 5-dimensional normal sample that of the whole
CUTOFF = 30.86  # 0.99999 quantile of chi-square with 5 degrees of freedom
STARTS = 6
SUBSET = 12  # documents in a random start, on average; few, so that some starts hold no outlier
LEAN = 50.0  # documents that the estimate of the wider group counts for
EVERYTHING = "*"


def _per_row(flags, offsets):
    total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return total[offsets[1:]] - total[offsets[:-1]]


def _duplicates(hashes, rows):
    """Which entries equal an earlier one of the same row, and which equal any other."""
    order = np.lexsort((np.arange(len(hashes)), hashes, rows))
    same = np.zeros(len(hashes) + 1, bool)
    same[1:-1] = (hashes[order][1:] == hashes[order][:-1]) & (rows[order][1:] == rows[order][:-1])
    later, repeated = np.zeros(len(hashes), bool), np.zeros(len(hashes), bool)
    later[order], repeated[order] = same[:-1], same[:-1] | same[1:]
    return later, repeated


def _lines(data, offsets):
    """Starts, ends and rows of the lines that hold a word."""
    breaks = np.flatnonzero(data == 10)
    starts = np.sort(np.concatenate([offsets[:-1], breaks + 1]))
    ends = np.sort(np.concatenate([offsets[1:], breaks]))
    # A row's first line starts at its offset, so both lists pair up in order.
    words = np.concatenate([[0], np.cumsum(~WHITESPACE[data], dtype=np.int64)])
    held = words[ends] > words[starts]
    starts, ends = starts[held], ends[held]
    return starts, ends, np.searchsorted(offsets, starts, "right") - 1


def _measure(batches):
    for batch in slices(batches):
        data, offsets = utf8_buffer(batch.column(batch.schema.get_field_index("text")))
        n = batch.num_rows
        starts, ends, rows = word_spans(data, offsets)
        n_words = np.bincount(rows, minlength=n)
        word_chars = _per_row(~WHITESPACE[data] & ((data & 0xC0) != 0x80), offsets)
        line_starts, line_ends, line_rows = _lines(data, offsets)
        copied, _ = _duplicates(span_hashes(data, line_starts, line_ends), line_rows)
        enough = n_words[rows] >= WINDOW
        index = np.flatnonzero(enough)
        first = np.concatenate([[0], np.cumsum(n_words)])
        grams, gram_rows = ngram_hashes(span_hashes(data, starts, ends)[enough], rows[enough], WINDOW, n)
        at = index[first[rows[index]] + n_words[rows[index]] - index >= WINDOW]
        _, repeated = _duplicates(grams, gram_rows)
        change = np.zeros(len(rows) + WINDOW + 1, np.int64)
        np.add.at(change, at[repeated], 1)
        np.add.at(change, at[repeated] + WINDOW, -1)
        inside = np.cumsum(change)[:len(rows)] > 0
        stats = [n_words, word_chars, _per_row(SYMBOLS[data], offsets),
                 np.bincount(line_rows[copied], minlength=n), np.bincount(rows[inside], minlength=n)]
        keep = [i for i, name in enumerate(batch.schema.names) if name != "text"]
        yield pa.RecordBatch.from_arrays(
            [*[batch.column(i) for i in keep], *[pa.array(s.astype(np.int64)) for s in stats]],
            [*[batch.schema.names[i] for i in keep], *STATS])


def _group_key(*columns):
    """One text for the values of these columns; null differs from every value."""
    return F.concat(*[F.coalesce(F.concat(F.lit("="), F.col(c), F.lit("\n")), F.lit("-\n")) for c in columns])


def _solve(batches):
    """Add the inverse and the log determinant (volume) of each covariance, with the least meaningful variances added."""
    p = len(FEATURES)
    floor = np.diag(np.square(list(FEATURES.values())))
    for batch in batches:
        spread = np.array(batch["spread"].tolist(), float).reshape(-1, p, p) + floor
        yield batch.assign(inverse=list(np.linalg.inv(spread).reshape(-1, p * p)), volume=np.linalg.slogdet(spread)[1])


def _solved(estimates, name):
    schema = StructType([*estimates.schema.fields, StructField("inverse", ArrayType(DoubleType())),
                         StructField("volume", DoubleType())])
    return stored(estimates.mapInPandas(_solve, schema), name)


def _moments(rows, names):
    """Centre and spread (covariance, row by row) of the rows of each group and start."""
    p = len(names)
    found = rows.groupBy("group", "start").agg(
        F.array(*[F.avg(f) for f in names]).alias("center"),
        *[F.covar_pop(names[i], names[j]).alias(f"c{i}_{j}") for i in range(p) for j in range(i, p)])
    return _solved(found.select("group", "start", "center", F.array(*[
        F.col(f"c{min(i, j)}_{max(i, j)}") * CORE_FACTOR for i in range(p) for j in range(p)]).alias("spread")), "moments")


def _closest(rows, estimates, names):
    """New estimates from the three quarters of each group that are closest to the given ones."""
    measured = rows.join(estimates, "group").withColumn("distance", _distance(names)).select(
        "group", "start", "distance", *names)
    edges = stored(measured.groupBy("group", "start").agg(F.percentile_approx("distance", CORE).alias("edge")), "edges")
    return _moments(measured.join(edges, ["group", "start"]).where("distance <= edge"), names)


def _least(estimates):
    """The estimate of least determinant of each group."""
    best = F.min_by(F.struct("start", "center", "spread", "inverse", "volume"), F.struct("volume", "start"))
    return stored(estimates.groupBy("group").agg(best.alias("best")).select("group", "best.*"), "least")


def central_estimates(rows, names):
    """Minimum-covariance-determinant estimate of each group: group, size, center, spread, inverse and volume.

    `rows` has group, doc_id and the named features.  One search starts from the rows that are central
    in most features, the others from a few random rows each.  After two steps the best one goes on until no
    determinant falls any more.
    """
    middle = stored(rows.groupBy("group").agg(F.count("*").alias("size"), *[
        F.percentile_approx(f, [0.1, 0.9]).alias(f"q_{f}") for f in names]), "middle")
    outside = sum((~F.col(f).between(F.col(f"q_{f}")[0], F.col(f"q_{f}")[1])).cast("int") for f in names)
    placed = rows.join(middle, "group").withColumn("outside", outside)
    # Stored, these few rows can be broadcast, and a large group isn't brought together in one task.
    central = stored(placed.groupBy("group").agg(F.min("outside").alias("central")), "central")
    part = 1_000_000
    size = F.greatest(F.col("size"), F.lit(2 * SUBSET))  # half of a small group at most, or all its starts would be the same
    starts = [F.when(F.col("outside") == F.col("central"), 0)] + [
        F.when(F.pmod(F.xxhash64("doc_id", F.lit(k)), F.lit(part)) * size < SUBSET * part, k) for k in range(1, STARTS)]
    chosen = placed.join(central, "group").select("group", F.explode(F.array_compact(F.array(*starts))).alias("start"), *names)
    found = _moments(chosen, names)
    for _ in range(2):
        found = _closest(rows, found, names)
    found = _least(found)
    while True:
        moved = _closest(rows, found, names)
        fallen = moved.join(found.select("group", F.col("volume").alias("before")), "group").where(
            F.col("volume") < F.col("before") - 0.01)
        if fallen.isEmpty():
            return found.join(middle.select("group", "size"), "group")
        found = _least(found.unionByName(moved))


def _leaning(groups, estimates):
    """(own, center, inverse) for each own group of (own, language), drawn towards the wider groups by their sizes."""
    def of(kind):
        return estimates.select(F.col("group").alias(kind), *[F.col(c).alias(f"{kind}_{c}") for c in ("size", "center", "spread")])

    def drawn(kind, wider, value):
        size = F.col(f"{kind}_size")
        return F.zip_with(f"{kind}_{value}", wider, lambda x, y: (x * size + y * LEAN) / (size + LEAN))

    joined = groups.join(of("own"), "own").join(of("language"), "language").withColumn("all", F.lit(EVERYTHING)).join(
        of("all"), "all")
    return _solved(joined.select("own", *[
        drawn("own", drawn("language", F.col(f"all_{value}"), value), value).alias(value) for value in ("center", "spread")]), "judges")


def _distance(names):
    gap = [F.col(f) - F.col("center")[i] for i, f in enumerate(names)]
    p = len(names)
    return sum((gap[i] * gap[j] * F.col("inverse")[i * p + j] * (1 if i == j else 2)
                for i in range(p) for j in range(i, p)), F.lit(0.0))


def judge(docs):
    """Statistics and verdict for every document.

    `docs` has doc_id, text, lang and source.  Returns doc_id, n_words, word_chars (code
    points in words), n_symbols, n_dup_lines (lines with a word that equal an earlier
    line), n_repeat_words (words in 5-word windows that occur twice or more in the
    text), base_failed (under 10 words, or over 20% repeated words), distance
    (squared Mahalanobis distance; null if base_failed) and kept.  Null language
    or source counts as a value.
    """
    ensure_on_executors(docs.sparkSession)
    texts = docs.select("doc_id", _group_key("lang", "source").alias("own"),
                        F.concat(F.lit(EVERYTHING), _group_key("lang")).alias("language"), "text")
    stats = texts.mapInArrow(_measure, "doc_id long, own string, language string, " + ", ".join(f"{s} long" for s in STATS))
    failed = (F.col("n_words") < 10) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 20)
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    stats = stored(stats.withColumns({
        "base_failed": failed, "f_words": F.log(words), "f_length": F.log(chars / words),
        "f_symbols": F.sqrt(F.col("n_symbols") / chars), "f_lines": F.sqrt(F.col("n_dup_lines") / words),
        "f_repeats": F.sqrt(F.col("n_repeat_words") / words)}), "stats")
    names = list(FEATURES)
    passed = stats.where("not base_failed")
    rows = passed.select(F.explode(F.array("own", "language", F.lit(EVERYTHING))).alias("group"), "doc_id", *names)
    judges = _leaning(passed.select("own", "language").distinct(), central_estimates(rows, names))
    judged = stats.join(judges, "own", "left").withColumn("distance", F.when(~F.col("base_failed"), _distance(names)))
    return judged.select("doc_id", *STATS, "base_failed", "distance", (
        ~F.col("base_failed") & (F.col("distance") <= CUTOFF)).alias("kept"))
