"""Language identification that follows a text from word to word.

Learning counts letter trigrams per language, and how much of each script a language uses. To
label a text, every word gets a score for each language whose scripts include the word's own;
a Viterbi pass then finds the best sequence of languages, where each switch costs a fixed
penalty. A passage in another language so becomes a span of its own, and single odd words do
not. The language with the most letters names the text.

Counting and labelling are vectorised per Arrow batch, in parts of bounded size. Long texts are
labelled in pieces that overlap, so the words at an edge are judged with what surrounds them. The
model is one table of ``BUCKETS`` numbers per language, whatever the size of the corpus.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.text import slices

BUCKETS = 1 << 15
PART_BYTES = 2_000_000
# Letters, blanks and marks that are labelled together, and how many around them are looked at.
PIECE = 20_000
OVERLAP = 1_000
SWITCH_PENALTY = 15.0
LEAST_SCRIPT_SHARE = 0.01
UNKNOWN = "und"
BETWEEN_WORDS = re.compile(r"[\W\d_]")

# First and last code point of the main letter ranges of each script.
SCRIPTS = {
    "latin": [(0x41, 0x24F), (0x1E00, 0x1EFF)],
    "greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)],
    "cyrillic": [(0x400, 0x52F)],
    "armenian": [(0x530, 0x58F)],
    "hebrew": [(0x590, 0x5FF)],
    "arabic": [(0x600, 0x6FF), (0x750, 0x77F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "devanagari": [(0x900, 0x97F)],
    "bengali": [(0x980, 0x9FF)],
    "tamil": [(0xB80, 0xBFF)],
    "thai": [(0xE00, 0xE7F)],
    "georgian": [(0x10A0, 0x10FF)],
    "hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)],
    "kana": [(0x3040, 0x30FF)],
    "han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0x20000, 0x3FFFF)],
}


def _letter_table() -> np.ndarray:
    """For each code point: 0 if it is no letter, else 1 + the number of its script."""
    table = np.fromiter((chr(i).isalpha() for i in range(0x20000)), bool, 0x20000)
    table = np.concatenate([table, np.ones(0x20000, bool), np.zeros(0x110000 - 0x40000, bool)])
    script = np.full(0x110000, len(SCRIPTS) + 1, np.uint8)
    for number, ranges in enumerate(SCRIPTS.values()):
        for first, last in ranges:
            script[first:last + 1] = number + 1
    return np.where(table, script, 0).astype(np.uint8)


def _letters(texts: list[str], table: np.ndarray):
    """All letters of the texts in one row.

    Returns their trigram buckets and scripts, the index of each word's first letter, the text
    that each word belongs to and where in it the word starts.
    """
    lowered = [t.lower() for t in texts]
    points = np.frombuffer(("\n" + "\n".join(lowered) + "\n").encode("utf-32-le", "surrogatepass"), "<u4")
    script = table[points]
    plain = np.where(script > 0, points, 0)
    code = plain[1:-1] * np.uint32(0x9E3779B1)
    code ^= plain[:-2] * np.uint32(0x85EBCA6B) + np.uint32(0x27D4EB2F)
    code = (code ^ code >> np.uint32(15)) * np.uint32(0xC2B2AE35) + plain[2:] * np.uint32(0x165667B1)
    code = (code ^ code >> np.uint32(13)) * np.uint32(0x27D4EB2F) >> np.uint32(17)
    at = np.flatnonzero(script[1:-1])
    first = np.flatnonzero(script[at] == 0)
    ends = np.cumsum([0] + [len(t) + 1 for t in lowered])
    text = np.searchsorted(ends[1:], at[first], side="right")
    return code[at], script[at + 1], first, text, at[first] - ends[text]


def _pieces(text: str) -> Iterator[tuple[str, int, int]]:
    """Cuts a text between words: each piece with what surrounds it, and where it starts and ends in that.

    A run of more than ``PIECE`` letters is cut as well, so that no piece can grow.
    """
    def gap(after: int) -> int:
        found = BETWEEN_WORDS.search(text, after, after + PIECE) if after < len(text) else None
        return found.start() if found else min(after + PIECE, len(text))

    start = 0
    while start < len(text):
        end = gap(start + PIECE)
        before = min(gap(start - OVERLAP), start) if start > OVERLAP else 0
        after = gap(end + OVERLAP)
        yield text[before:after], start - before, end - before
        start = end


def _some(pieces: Iterator[tuple[int, tuple[str, int, int]]]) -> Iterator[list]:
    """Numbered pieces in groups of about ``PART_BYTES`` characters."""
    group, held = [], 0
    for piece in pieces:
        group.append(piece)
        held += len(piece[1][0])
        if held >= PART_BYTES:
            yield group
            group, held = [], 0
    if group:
        yield group


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    table, counts = _letter_table(), {}
    width = BUCKETS + len(SCRIPTS) + 2
    for batch in batches:
        for part in slices(batch, 0, PART_BYTES):
            texts, langs = part.column(0).to_pylist(), part.column(1).to_pylist()
            for lang in set(langs):
                own = counts.setdefault(lang, np.zeros(width, np.int64))
                known = (t.lower() for t, k in zip(texts, langs) if k == lang)
                for group in _some((i, piece) for i, text in enumerate(known) for piece in _pieces(text)):
                    code, script, *_ = _letters([text[a:b] for _, (text, a, b) in group], table)
                    own[:BUCKETS] += np.bincount(code, minlength=BUCKETS)
                    own[BUCKETS:] += np.bincount(script, minlength=width - BUCKETS)
    for lang, own in counts.items():
        used = np.flatnonzero(own)
        yield pa.record_batch({"lang": pa.array([lang] * len(used)), "bucket": pa.array(used, pa.int32()), "n": own[used]})


def learn_languages(documents: DataFrame) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Learns from rows with a text and a lang: languages, log scores by bucket, scripts in use."""
    known = documents.where(F.col("text").isNotNull() & F.col("lang").isNotNull()).select("text", "lang")
    counts = known.mapInArrow(_count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    rows = counts.toPandas()  # at most BUCKETS numbers for each language
    langs = sorted(rows["lang"].unique())
    table = np.zeros((len(langs), BUCKETS + len(SCRIPTS) + 2))
    table[[langs.index(k) for k in rows["lang"]], rows["bucket"].to_numpy(int)] = rows["n"]
    seen = table[:, :BUCKETS] + 0.5
    scores = np.log(seen / seen.sum(axis=1, keepdims=True)).astype(np.float32)
    scripts = table[:, BUCKETS:]
    return langs, scores, scripts >= LEAST_SCRIPT_SHARE * np.maximum(scripts.sum(axis=1, keepdims=True), 1)


def best_path(scores: np.ndarray, text: np.ndarray, penalty: float) -> np.ndarray:
    """The best language of each word (a column of ``scores``), text by text.

    ``text`` numbers the text of each word, in ascending order. All texts advance together,
    longest first, so a step costs the same for one text as for a thousand.
    """
    first = np.flatnonzero(np.diff(text, prepend=-1))
    length = np.diff(np.append(first, len(text)))
    order = np.argsort(-length, kind="stable")
    first, length = first[order], length[order]
    active = np.searchsorted(-length, -np.arange(length[0] if len(length) else 0), side="left")
    came_from = np.zeros(scores.shape, np.int16)
    total = np.zeros((scores.shape[0], len(first)), np.float32)
    own = np.arange(scores.shape[0], dtype=np.int16)[:, None]
    for step, n in enumerate(active):
        now = first[:n] + step
        best = total[:, :n].argmax(axis=0)
        switched = total[best, np.arange(n)] - penalty
        came_from[:, now] = np.where(switched > total[:, :n], best, own)
        total[:, :n] = np.maximum(total[:, :n], switched) + scores[:, now]
    path = np.zeros(len(text), np.int16)
    state = total.argmax(axis=0)
    for step in range(len(active) - 1, -1, -1):
        n = active[step]
        now = first[:n] + step
        path[now] = state[:n]
        state[:n] = came_from[state[:n], now]
    return path


def _word_languages(pieces: list[tuple[str, int, int]], model: tuple, penalty: float, table: np.ndarray):
    """For each word that starts inside its piece: the piece, the language and the letters."""
    _, scores, scripts = model
    code, script, first, piece, start = _letters([p for p, _, _ in pieces], table)
    if not len(first):
        return first, first, first
    word = np.add.reduceat(scores[:, code], first, axis=1)
    fits = scripts[:, script[first]]
    path = best_path(np.where(fits | ~fits.any(axis=0), word, word - 1000), piece, penalty)
    begin, end = np.array([p[1:] for p in pieces]).T
    own = (start >= begin[piece]) & (start < end[piece])
    return piece[own], path[own], np.diff(np.append(first, len(code)))[own]


def _label(model, penalty: float):
    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _letter_table()
        langs = model.value[0]
        for batch in batches:
            for part in slices(batch, 1, PART_BYTES):
                texts = [(t or "").lower() for t in part.column(1).to_pylist()]
                spans: list[list[dict]] = [[] for _ in texts]
                words = np.zeros(len(texts), np.int64)
                letters = np.zeros((len(texts), max(len(langs), 1)), np.int64)
                for group in _some((i, piece) for i, text in enumerate(texts) if langs for piece in _pieces(text)):
                    of, held = zip(*group)
                    piece, path, size = _word_languages(held, model.value, penalty, table)
                    text = np.array(of)[piece]
                    np.add.at(letters, (text, path), size)
                    turn = np.flatnonzero((np.diff(path, prepend=-1) != 0) | (np.diff(text, prepend=-1) != 0))
                    for t, k, n in zip(text[turn], path[turn], np.diff(np.append(turn, len(path)))):
                        if spans[t] and spans[t][-1]["lang"] == langs[k]:
                            spans[t][-1]["words"] += int(n)
                        else:
                            spans[t].append({"lang": langs[k], "word": int(words[t]), "words": int(n)})
                        words[t] += n
                total, most = letters.sum(axis=1), letters.argmax(axis=1)
                yield pa.record_batch({
                    "doc_id": part.column(0),
                    "lang_pred": pa.array([langs[k] if n else UNKNOWN for k, n in zip(most, total)], pa.string()),
                    "score": letters.max(axis=1) / np.maximum(total, 1),
                    "spans": pa.array(spans, pa.list_(pa.struct([("lang", pa.string()), ("word", pa.int32()), ("words", pa.int32())]))),
                })

    return label


def label_languages(documents: DataFrame, model: tuple, penalty: float = SWITCH_PENALTY) -> DataFrame:
    """The language of each text in ``documents`` (doc_id, text), by a model of ``learn_languages``.

    One row for each row: doc_id, lang_pred, score (the share of the letters that are in that
    language, 0 to 1) and spans (lang, number of the first word, words; a word is a run of
    letters, and one of more than ``PIECE`` letters may count as several). A text that is null or has no letter, or a model that has learned nothing, gives
    ``und``, score 0 and no spans. Other columns are ignored. An empty table gives an empty
    result.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    schema = "doc_id long, lang_pred string, score double, spans array<struct<lang string, word int, words int>>"
    return documents.select("doc_id", "text").mapInArrow(_label(shared, penalty), schema)


def predicted_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document, learned from the two thirds of them that are not held out."""
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = learn_languages(documents.where(~held_out))
    return label_languages(documents, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
