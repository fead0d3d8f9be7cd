"""Fill-in-the-middle training texts: a text is cut into prefix, middle and suffix, and the middle
moves to the end, behind markers, so that a model learns to fill gaps.

Texts are rearranged as bytes, many at a time. A scan finds where each text is cut. Every piece
then moves by one distance, so an array that holds the change of distance at the start of each
piece, summed up, gives the shift of every byte, and one scatter builds all outputs. Restoring
finds the markers and gathers the bytes from where they went.

Cuts fall between tokens, which are words with the white space before them. Where they fall and
what becomes of a text depends on its id and the seed alone, so reruns and retried tasks agree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlab.llm.tables import documents, ship

# Texts are handled in slices of this many bytes, or one text if it is longer. A slice takes
# about 20 times its size in memory.
SLICE_BYTES = 4_000_000
_OPEN, _CLOSE, _P, _S, _M = b"<>PSM"


def _slices(batch: pa.RecordBatch, column: str) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Parts of a batch with the bytes of a text column and the offsets of its texts in them."""
    total = np.cumsum(pc.binary_length(batch.column(column)).to_numpy(), dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        done = int(total[start - 1]) if start else 0
        end = max(start + 1, int(np.searchsorted(total, done + SLICE_BYTES, "right")))
        part = batch.slice(start, end - start)
        texts = part.column(column).cast(pa.string())
        bounds = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:][:len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0]:bounds[-1]]
        yield part, data, bounds - bounds[0]
        start = end


def _strings(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.StringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data))


def _bounds(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)


def _shifts(starts: np.ndarray, shifts: np.ndarray, size: int) -> np.ndarray:
    """The shift of each of ``size`` bytes, given where pieces start and how far each moves.
    Pieces are in order; of those that start together, all but the last are empty."""
    change = np.zeros(size + 1, np.int32)
    np.add.at(change, starts.ravel(), np.diff(shifts.ravel(), prepend=0).astype(np.int32))
    return np.cumsum(change[:size], dtype=np.int32)


def token_ends(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where tokens end in the joined bytes of several texts, after a leading 0, and how many
    tokens come before each text. Texts are cut as by ``\\s*\\S+|\\s+`` with ASCII white space."""
    white = (data == 32) | ((data >= 9) & (data <= 13))
    ends = np.zeros(len(data), bool)
    ends[:-1] = ~white[:-1] & white[1:]
    ends[bounds[1:][np.diff(bounds) > 0] - 1] = True
    ends = np.flatnonzero(ends) + 1
    return np.concatenate([[0], ends]).astype(np.int32), np.searchsorted(ends, bounds, "right")


def _rearranged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, data, bounds in _slices(batch, "text"):
            form = np.asarray(part.column("form").to_pylist(), dtype=object)
            ends, before = token_ends(data, bounds)
            n = np.diff(before)
            draws = np.sort([np.asarray(part.column(c)) % (n + 1) for c in ("draw_1", "draw_2")], axis=0)
            cuts = ends[before[:-1] + draws]
            pieces = np.stack([bounds[:-1], cuts[0], cuts[1]], axis=1)
            prefix, middle, suffix = np.diff(np.column_stack([pieces, bounds[1:]]), axis=1).T
            moved, suffix_first = form != "plain", form == "spm"
            out = _bounds(np.diff(bounds) + 9 * moved)
            start = out[:-1]
            to = np.stack([np.where(moved, start + np.where(suffix_first, suffix + 6, 3), start),
                           np.where(moved, start + prefix + suffix + 9, start + prefix),
                           np.where(moved, start + np.where(suffix_first, 3, prefix + 6), start + prefix + middle)],
                          axis=1)
            result = np.empty(out[-1], np.uint8)
            result[np.arange(len(data), dtype=np.int32) + _shifts(pieces, to - pieces, len(data))] = data
            for piece, letter in zip(to[moved].T, (_P, _M, _S)):
                result[piece - 3], result[piece - 2], result[piece - 1] = _OPEN, letter, _CLOSE
            chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
            counted = [pa.array(c, pa.int64(), mask=~moved)
                       for c in (chars[cuts[0]] - chars[bounds[:-1]], chars[cuts[1]] - chars[cuts[0]])]
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(n, pa.int64()), part.column("form"), *counted, _strings(result, out)],
                names=["id", "n", "form", "prefix_chars", "middle_chars", "output"])


def _restored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, data, bounds in _slices(batch, "output"):
            form = np.asarray(part.column("form").to_pylist(), dtype=object)
            moved = form != "plain"
            inner = data[1:-1]
            marks = np.flatnonzero((data[:-2] == _OPEN) & (data[2:] == _CLOSE)
                                   & ((inner == _P) | (inner == _S) | (inner == _M)))
            text = np.searchsorted(bounds, marks, "right") - 1
            marks = marks[moved[text] & (marks + 3 <= bounds[text + 1])].reshape(-1, 3) + 3
            first, second, middle = marks.T
            suffix_first = form[moved] == "spm"
            ends = np.stack([second - 3, middle - 3, bounds[1:][moved]])
            source = np.repeat(bounds[:-1, None], 3, axis=1)
            source[moved] = np.stack([np.where(suffix_first, second, first), middle,
                                      np.where(suffix_first, first, second)], axis=1)
            length = np.zeros((len(form), 3), np.int32)
            length[~moved, 2] = np.diff(bounds)[~moved]
            length[moved] = np.stack([np.where(suffix_first, ends[1] - second, ends[0] - first), ends[2] - middle,
                                      np.where(suffix_first, ends[0] - first, ends[1] - second)], axis=1)
            starts = _bounds(length.ravel())
            size = int(starts[-1])
            pieces = starts[:-1].reshape(-1, 3)
            result = data[np.arange(size, dtype=np.int32) + _shifts(pieces, source - pieces, size)]
            yield pa.RecordBatch.from_arrays([*part.columns, _strings(result, starts[::3])],
                                             names=[*part.schema.names, "restored"])


def _hash_group(key: Column, group: int) -> Column:
    """The ``group``-th 8 hexadecimal digits of a SHA-256 digest as a number."""
    return F.conv(F.substring(F.sha2(key, 256), 8 * group + 1, 8), 16, 10).cast("bigint")


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 42,
                   rate: int = 50, suffix_first: int = 80) -> DataFrame:
    """One row per input row: id, n (tokens), form, prefix_chars, middle_chars and output.

    ``rate`` percent of the texts are rearranged, ``suffix_first`` percent of those with the suffix
    in front (form ``spm``: <S>suffix<P>prefix<M>middle), the others with the prefix in front
    (``psm``: <P>prefix<S>suffix<M>middle). The rest stay as they are (``plain``), as do empty
    texts and texts that hold a marker; their piece lengths are NULL. A NULL text counts as
    empty. Rows with equal ids are cut alike; a NULL id counts as an empty one.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit("")))
    plain = (text == "") | F.rlike(text, F.lit("<[PSM]>")) | (_hash_group(key, 2) % 100 >= rate)
    form = F.when(plain, "plain").when(_hash_group(key, 3) % 100 < suffix_first, "spm").otherwise("psm")
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"), form.alias("form"),
                       _hash_group(key, 0).alias("draw_1"), _hash_group(key, 1).alias("draw_2"))
    ship(__name__)
    schema = (f"id {rows.schema['id'].dataType.simpleString()}, n bigint, form string, prefix_chars bigint, "
              "middle_chars bigint, output string")
    return rows.mapInArrow(_rearranged, schema).withColumnRenamed("id", id_col)


def restore_texts(rearranged: DataFrame) -> DataFrame:
    """The rows of ``fill_in_middle`` with ``restored``, the text rebuilt from output and form."""
    ship(__name__)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rearranged.schema)
    return rearranged.mapInArrow(_restored, f"{schema}, restored string")


def run_fill_in_middle(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each document is rearranged, with digests of the output and of the text restored from it."""
    return restore_texts(fill_in_middle(documents(spark, data_dir))).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2("restored", 256).alias("restored_sha256"))
