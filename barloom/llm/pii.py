"""Detect PII with regex patterns and a sequence tagger trained on word shapes and context.

The tagger is a `barloom.llm.crf.Crf` over the tokens of each line. It detects the entity types in
its labelled examples, such as names after a title, local phone numbers or credentials.
"""

from dataclasses import dataclass, replace
from functools import partial
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, length

from barloom.llm.arrays import sizes_to_offsets, find_runs
from barloom.llm.crf import Crf
from barloom.llm.pii_patterns import find_pattern_spans
from barloom.llm.rows import annotate, deterministic_sample, text
from barloom.llm.texts import Words, binary_array, byte_class

PII_SPANS_TYPE = "array<struct<kind: string, start: long, end: long>>"

MAX_EXAMPLES = 5_000
MAX_EXAMPLE_CHARS = 500_000

Span = tuple[str, int, int]

_TOKEN_BYTES = byte_class(rb"""[^\x20\x09-\x0D"',:;=<>!?|]""")
_SHAPE_OF_BYTE = bytes.maketrans(
    (ascii_uppercase + digits + ascii_lowercase).encode() + bytes(range(128, 256)),
    b"A" * 26 + b"9" * 10 + b"a" * (26 + 128),
)
_BIT_OF_SHAPE = np.full(256, 8, np.uint8)
_BIT_OF_SHAPE[list(b"Aa9")] = 1, 2, 4
# Token length buckets. The larger boundaries reflect the lengths of common keys and hashes.
_LENGTH_CLASS = np.searchsorted(
    [1, 2, 3, 4, 5, 7, 9, 10, 11, 12, 15, 16, 19, 23, 31], range(33)
)

# Each template is (attribute name, offset from the current token).
FEATURE_TEMPLATES = (
    ("shape", 0),
    ("shape", -1),
    ("shape", 1),
    ("makeup", 0),
    ("word", 0),
    ("word", -1),
    ("word", -2),
    ("word", 1),
    ("gap", 0),
    ("gap", 1),
)


@dataclass(frozen=True)
class Tokens:
    """A tokenized batch of texts with line boundaries (``lines``) and per-token attributes.

    ``shape`` collapses each run of uppercase letters, other letters or digits to ``A``, ``a`` or
    ``9``. ``makeup`` encodes token length and character classes. ``gap`` is the preceding byte.
    """

    words: Words
    lines: np.ndarray
    attributes: dict[str, pa.Array]

    @classmethod
    def of(cls, texts: pa.Array) -> "Tokens":
        """Tokenize on whitespace and delimiters, stripping a trailing period from each token."""
        words = Words.of(texts, _TOKEN_BYTES)
        data = np.frombuffer(words.data, np.uint8)
        ends_with_period = (data[words.ends - 1] == ord(".")) & (
            words.ends - words.starts > 1
        )
        words = replace(words, ends=words.ends - ends_with_period)
        line_ends = np.searchsorted(words.starts, np.flatnonzero(data == ord("\n")))

        char_classes = np.frombuffer(
            words.data.translate(_SHAPE_OF_BYTE), np.uint8
        ).copy()
        accented_capitals = np.flatnonzero((data[:-1] == 0xC3) & (data[1:] < 0x9F))
        char_classes[accented_capitals] = char_classes[accented_capitals + 1] = ord("A")
        is_run_start = char_classes != np.roll(char_classes, 1)
        is_run_start[words.ends] = True
        bounds = np.column_stack([words.starts, words.ends]).ravel()
        bounds = np.cumsum(is_run_start, dtype=np.int32)[bounds] - 1
        collapsed = char_classes[is_run_start]
        shapes = binary_array(collapsed, np.append(bounds, len(collapsed)))
        class_masks = np.bitwise_or.reduceat(_BIT_OF_SHAPE[collapsed], bounds)[::2]
        length_buckets = _LENGTH_CLASS.take(words.ends - words.starts, mode="clip")
        attributes = {
            "word": words.values(lower=True),
            "shape": shapes.take(np.arange(0, len(bounds), 2)),
            "makeup": pa.array(16 * length_buckets + class_masks),
            "gap": pa.array(data[words.starts - 1]),
        }
        return cls(words, np.unique(np.append(0, line_ends)), attributes)

    def features(
        self, vocabularies: dict[str, pa.Array], dropout: float = 0.0
    ) -> tuple[np.ndarray, int]:
        """Return the feature index for each template and token, and the total feature count.

        Within a template, 0 means the neighbour is outside the line and 1 means out of vocabulary.
        Training masks a ``dropout`` fraction of the values so that being unknown is not predictive.
        """
        encoded = {
            name: pc.index_in(self.attributes[name], vocabulary)
            .fill_null(-1)
            .to_numpy()
            + 2
            for name, vocabulary in vocabularies.items()
        }
        if dropout:
            rng = np.random.default_rng(0)
            for ids in encoded.values():
                ids[rng.random(len(ids)) < dropout] = 1
        line_ids = np.repeat(np.arange(1, len(self.lines)), np.diff(self.lines))
        base_indices = sizes_to_offsets(
            np.array([len(vocabularies[name]) + 2 for name, _ in FEATURE_TEMPLATES])
        )
        rows = [
            base_idx
            + _shift(encoded[name], offset) * (_shift(line_ids, offset) == line_ids)
            for (name, offset), base_idx in zip(FEATURE_TEMPLATES, base_indices)
        ]
        return np.stack(rows), int(base_indices[-1])

    def in_code_points(self, text_idx: int, byte_offsets: np.ndarray) -> np.ndarray:
        """Convert ``byte_offsets`` to code point offsets from the start of the given text."""
        start, end = self.words.offsets[text_idx : text_idx + 2]
        data = np.frombuffer(self.words.data, np.uint8)[start:end]
        return sizes_to_offsets(data & 0xC0 != 0x80)[byte_offsets - start]


@dataclass(frozen=True)
class Tagger:
    """A trained BIO tagger. Labels: 0 (outside), 2k + 1 (begins kind ``k``), 2k + 2 (inside it)."""

    kinds: list[str]
    vocabularies: dict[str, pa.Array]
    crf: Crf

    def tag(self, texts: pa.Array) -> list[list[Span]]:
        """Return each text's ``(kind, start, end)`` spans, with offsets in code points."""
        tokens = Tokens.of(texts)
        words = tokens.words
        labels = self.crf.decode(tokens.features(self.vocabularies)[0], tokens.lines)
        kind_ids = (labels - 1) // 2
        span_breaks = np.flatnonzero(
            (labels % 2 == 1) | (kind_ids != _shift(kind_ids, -1))
        )
        starts, ends = find_runs(labels > 0, np.append(tokens.lines, span_breaks))
        byte_ranges = np.column_stack([words.starts[starts], words.ends[ends - 1]])
        text_indices = words.text_of(starts)
        spans = [[] for _ in range(len(texts))]
        for text_idx in np.unique(text_indices):
            span_slice = slice(*np.searchsorted(text_indices, [text_idx, text_idx + 1]))
            char_ranges = tokens.in_code_points(
                text_idx, byte_ranges[span_slice]
            ).tolist()
            spans[text_idx] = [
                (self.kinds[k], *bounds)
                for k, bounds in zip(kind_ids[starts[span_slice]], char_ranges)
            ]
        return spans


def train_tagger(
    examples: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_chars: int = MAX_EXAMPLE_CHARS,
    outside_bias: float = 1.0,
) -> Tagger:
    """Train a tagger on rows of ``text`` and ``spans`` (of type `PII_SPANS_TYPE`).

    Training runs on the driver, on a deterministic sample of at most ``max_examples`` rows and
    ``max_chars`` characters. Null spans and spans with a null field are ignored. With no examples,
    the tagger detects nothing. PII is far more common in the examples than in a real corpus, so
    ``outside_bias`` is added to every token's log odds of being outside a span.
    """
    sample = examples.select(text().alias("text"), col("spans").cast(PII_SPANS_TYPE))
    sample = deterministic_sample(
        sample.filter(length("text") <= max_chars), max_examples, "text", "spans"
    )
    cumulative_chars = expr(
        "sum(length(text)) OVER (ORDER BY draw ROWS UNBOUNDED PRECEDING)"
    )
    rows = (
        sample.withColumn("so_far", cumulative_chars)
        .filter(col("so_far") <= max_chars)
        .collect()
    )
    annotations = [
        [span for span in row.spans or () if span and None not in tuple(span)]
        for row in rows
    ]
    kinds = sorted({span.kind for spans in annotations for span in spans})
    tokens = Tokens.of(pa.array([row.text for row in rows], pa.string()))
    vocabularies = {
        name: _frequent_values(values) for name, values in tokens.attributes.items()
    }
    features, n_features = tokens.features(vocabularies, dropout=0.1)
    labels = _label_tokens(tokens, annotations, kinds)
    crf = Crf.fit(features, labels, tokens.lines, (n_features, 2 * len(kinds) + 1))
    crf.weights[:, 0] += outside_bias / len(FEATURE_TEMPLATES)
    return Tagger(kinds, vocabularies, crf)


def detect_pii(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Add ``base_spans`` (pattern matches), ``spans`` (all detections) and ``redacted_text``.

    Spans use end-exclusive code point offsets and are sorted by start. Pattern spans are always
    kept and take precedence over overlapping tagger spans. Redaction replaces each span with
    ``[KIND]``. A null or empty text has no spans and is left unchanged. Rows are processed
    independently, including duplicates. Empty input returns an empty DataFrame.
    """
    schema = (
        f"base_spans {PII_SPANS_TYPE}, spans {PII_SPANS_TYPE}, redacted_text string"
    )
    annotated = annotate(
        docs, partial(_detect_pii_batch, tagger), schema, chunk_bytes=2 << 20
    )
    return annotated.withColumn("redacted_text", coalesce("redacted_text", "text"))


def _detect_pii_batch(tagger: Tagger, texts: pa.Array) -> list:
    candidate_mask = pc.match_substring_regex(texts, "[0-9@]").to_pylist()
    results = []
    for value, is_candidate, tagger_spans in zip(
        texts, candidate_mask, tagger.tag(texts)
    ):
        base_spans = find_pattern_spans(value.as_py()) if is_candidate else []
        spans = sorted(
            base_spans + _non_overlapping_spans(tagger_spans, base_spans),
            key=lambda span: span[1],
        )
        results.append(
            (base_spans, spans, _redact(value.as_py(), spans) if spans else None)
        )
    return list(zip(*results))


def _non_overlapping_spans(
    tagger_spans: list[Span], base_spans: list[Span]
) -> list[Span]:
    """Return the tagger spans that overlap none of ``base_spans``, which must be sorted."""
    if not (tagger_spans and base_spans):
        return tagger_spans
    max_ends = np.maximum.accumulate([0, *(end for _, _, end in base_spans)])
    n_started = np.searchsorted(
        [start for _, start, _ in base_spans], [end for _, _, end in tagger_spans]
    )
    return [
        span
        for span, max_end in zip(tagger_spans, max_ends[n_started])
        if max_end <= span[1]
    ]


def _redact(original: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in spans:
        if start >= cursor:
            parts += [original[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join(parts) + original[cursor:]


def _label_tokens(
    tokens: Tokens, annotations: list[list[Span]], kinds: list[str]
) -> np.ndarray:
    """Return the BIO label of each token. A token belongs to any span that it overlaps."""
    words = tokens.words
    labels = np.zeros(len(words), np.int64)
    for text_idx, spans in enumerate(annotations):
        token_slice = slice(*words.bounds[text_idx : text_idx + 2])
        starts, ends = tokens.in_code_points(
            text_idx, np.stack([words.starts[token_slice], words.ends[token_slice]])
        )
        for kind, start, end in spans:
            token_indices = token_slice.start + np.flatnonzero(
                (starts < end) & (ends > start)
            )
            labels[token_indices] = 2 * kinds.index(kind) + 2
            labels[token_indices[:1]] -= 1
    return labels


def _frequent_values(values: pa.Array, min_count: int = 3) -> pa.Array:
    """Build a vocabulary that excludes rare values, so the model also learns to handle unknowns."""
    counts = pc.value_counts(values)
    return counts.field("values").filter(
        pc.greater_equal(counts.field("counts"), min_count)
    )


def _shift(values: np.ndarray, offset: int) -> np.ndarray:
    """Return ``values[i + offset]`` for each index ``i``, or 0 where that is out of bounds."""
    return np.pad(values, abs(offset))[abs(offset) + offset :][: len(values)]
