"""Fill-in-the-middle texts: documents cut in three and reordered, so that a model learns to fill gaps.

Texts are cut between units, a run of ASCII letters or any other single character, so no English word
is torn.  Where to cut and how to order the pieces follows from a hash of the document's id: every run,
and every retry of a lost task, gives the same texts.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import functions as F

from pavemap.llm.words import slices
from pavemap.runtime import ensure_on_executors

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
MARKERS = "<[PSM]>"
UNIT = rb"[A-Za-z]+|[\x00-\x40\x5B-\x60\x7B-\x7F]|[\xC0-\xFF][\x80-\xBF]+"  # on UTF-8 bytes
UNIT_END = b"\xff"  # never part of UTF-8
COLUMNS = "doc_id {}, n long, form string, prefix_chars long, middle_chars long, output string"


def units(texts):
    """The units of each binary text as a list array; each list ends with one empty item."""
    marked = pc.replace_substring_regex(texts, pattern=UNIT, replacement=rb"\0" + UNIT_END)
    return pc.split_pattern(marked, pattern=UNIT_END)


def _remainder(values, divisor):
    return pc.subtract(values, pc.multiply(pc.divide(values, divisor), divisor))


def pieces(lists, first, second):
    """Prefix, middle and suffix of each text, cut before the units numbered `first` and `second`."""
    parents = pc.list_parent_indices(lists)
    starts = pc.cast(lists.offsets[:-1], pa.int64())
    ordinals = pc.subtract(pa.array(np.arange(len(parents))), pc.take(pc.subtract(starts, starts[0]), parents))
    after_first = pc.greater_equal(ordinals, pc.take(first, parents))
    after_second = pc.greater_equal(ordinals, pc.take(second, parents))
    values = pc.list_flatten(lists)
    total = pc.cast(pc.list_value_length(lists), pa.int64())
    found = []
    for role, sizes in ((pc.invert(after_first), first),
                        (pc.and_not(after_first, after_second), pc.subtract(second, first)),
                        (after_second, pc.subtract(total, second))):
        offsets = pa.array(np.concatenate([[0], pc.cumulative_sum(sizes).to_numpy()]))
        rebuilt = pa.LargeListArray.from_arrays(offsets, pc.filter(values, role))
        found.append(pc.binary_join(rebuilt, pa.scalar(b"", pa.large_binary())))
    return found


def _rearrange(plain_from, spm_below):
    def run(batches):
        for batch in slices(batches):
            if batch.num_rows == 0:
                continue
            doc_id, text, h1, h2, h3, h4 = (batch.column(i) for i in range(6))
            text = pc.fill_null(text.cast(pa.large_binary()), b"")
            lists = units(text)
            n = pc.subtract(pc.cast(pc.list_value_length(lists), pa.int64()), 1)
            cuts = [_remainder(h, pc.add(n, 1)) for h in (h1, h2)]
            prefix, middle, suffix = pieces(lists, pc.min_element_wise(*cuts), pc.max_element_wise(*cuts))
            plain = pc.or_(pc.equal(n, 0), pc.greater_equal(_remainder(h3, 100), plain_from))
            for marker in (PREFIX, SUFFIX, MIDDLE):
                plain = pc.or_(plain, pc.match_substring(text, marker))
            spm = pc.less(_remainder(h4, 100), spm_below)
            mark = [pa.scalar(m, pa.large_binary()) for m in (PREFIX, SUFFIX, MIDDLE, b"")]
            moved = pc.binary_join_element_wise(
                pc.if_else(spm, mark[1], mark[0]), pc.if_else(spm, suffix, prefix),
                pc.if_else(spm, mark[0], mark[1]), pc.if_else(spm, prefix, suffix), mark[2], middle, mark[3])
            chars = [pc.if_else(plain, None, pc.cast(pc.utf8_length(p.cast(pa.large_string())), pa.int64()))
                     for p in (prefix, middle)]
            form = pc.if_else(plain, "plain", pc.if_else(spm, "spm", "psm"))
            yield pa.RecordBatch.from_arrays(
                [doc_id, n, form, *chars, pc.if_else(plain, text, moved).cast(pa.string())],
                ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])
    return run


def rearrange(docs, seed="1", infill_percent=90, spm_percent=20):
    """One training text for each row of `docs` (doc_id, text; other columns are ignored).

    Returns doc_id, n (units of the text), form, prefix_chars and middle_chars (code points; null if
    plain) and output.  The form says what output holds:

    plain   the text as it is: empty texts, texts that hold a marker already, and all but
            `infill_percent` percent of the others
    psm     `<P>` prefix `<S>` suffix `<M>` middle
    spm     `<S>` suffix `<P>` prefix `<M>` middle, for `spm_percent` percent of the rearranged texts

    A null text counts as empty, a null id as an id of no characters; repeated rows give equal rows.
    Another `seed` cuts elsewhere.  Memory grows with the longest text, not with their number.
    """
    ensure_on_executors(docs.sparkSession)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256)
    numbers = [F.conv(F.substring("digest", 1 + 8 * i, 8), 16, 10).cast("long").alias(f"h{i + 1}") for i in range(4)]
    keyed = docs.select("doc_id", "text", digest.alias("digest")).select("doc_id", "text", *numbers)
    return keyed.mapInArrow(_rearrange(infill_percent, spm_percent),
                            COLUMNS.format(docs.schema["doc_id"].dataType.simpleString()))


def restored():
    """Column: the original text, put together again from `form` and `output`."""
    part = F.split("output", MARKERS)
    return F.when(F.col("form") == "psm", F.concat(part[1], part[3], part[2])).when(
        F.col("form") == "spm", F.concat(part[2], part[3], part[1])).otherwise(F.col("output"))
