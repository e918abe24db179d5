"""SentencePiece encoding and decoding as shortest paths through a weighted transducer.

A model file is compiled once into a transducer with three parts: the normaliser
(a leading space, spaces written as U+2581), one arc per piece, and byte arcs for
characters that no piece holds. Composed with an input, it gives a lattice over
the input's positions; its shortest path in the tropical semiring is the encoding:

* unigram models weigh an arc by minus the piece's log-probability;
* BPE models weigh the step from one piece to the next: 0 if merging the two
  pieces' characters gives back just these two, infinite otherwise. Every input has
  exactly one path of finite weight, and it is the one that the merges lead to.

No piece holds a character followed by U+2581, so a text splits there into words that
are solved on their own; solved words are kept in a table of bounded size.
"""

from __future__ import annotations

import math
import os
import re
from array import array
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.batches import with_columns
from tillroll.sources.tables import read_table

SPACE = "▁"
_UNIGRAM, _BPE = 1, 2
_NORMAL, _UNKNOWN, _USER, _BYTE = 1, 2, 4, 6
_PENALTY = 10.0  # an unknown character scores this much below the worst piece

# Words whose encodings a Python worker keeps (about 30 MB), and as many pairs of pieces; a full table is emptied.
WORDS_KEPT = 150_000
# Texts are encoded and decoded in parts of about this many bytes, since Python's objects take several times as much.
PART_BYTES = 4_000_000


@dataclass(frozen=True)
class Model:
    """What the transducer needs of a SentencePiece model file."""

    pieces: tuple[str, ...]
    scores: tuple[float, ...]
    kinds: tuple[int, ...]
    bpe: bool
    byte_fallback: bool
    leading_space: bool
    squeeze_spaces: bool


def load_model(path: str) -> Model:
    """Read a SentencePiece model of type unigram or BPE whose characters are taken as they are."""
    from sentencepiece import sentencepiece_model_pb2

    proto = sentencepiece_model_pb2.ModelProto()
    with open(path, "rb") as f:
        proto.ParseFromString(f.read())
    rules, trained = proto.normalizer_spec, proto.trainer_spec
    if trained.model_type not in (_UNIGRAM, _BPE):
        raise ValueError("only unigram and BPE models are supported")
    if rules.precompiled_charsmap or not rules.escape_whitespaces or trained.treat_whitespace_as_suffix:
        raise ValueError("only models that keep characters and lead words with a space are supported")
    if any(p.type == _USER for p in proto.pieces):
        raise ValueError("user-defined pieces are not supported")
    return Model(
        tuple(p.piece for p in proto.pieces),
        tuple(p.score for p in proto.pieces),
        tuple(p.type for p in proto.pieces),
        trained.model_type == _BPE,
        trained.byte_fallback,
        rules.add_dummy_prefix,
        rules.remove_extra_whitespaces,
    )


def default_model_path() -> str:
    """The BPE model with byte fallback in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@dataclass
class Transducer:
    """A compiled model; ``encode`` gives piece ids as packed 32-bit integers."""

    model: Model
    arcs: dict[str, int] = field(init=False)
    words: dict[str, bytes] = field(init=False, default_factory=dict)

    def __post_init__(self) -> None:
        m = self.model
        self.arcs = {p: i for i, (p, kind) in enumerate(zip(m.pieces, m.kinds, strict=True)) if kind == _NORMAL}
        self.longest = max(map(len, self.arcs), default=1)
        self.byte_ids = [0] * 256
        for i, kind in enumerate(m.kinds):
            if kind == _BYTE:
                self.byte_ids[int(m.pieces[i][3:-1], 16)] = i
        self.unknown = next((i for i, kind in enumerate(m.kinds) if kind == _UNKNOWN), 0)
        self.unknown_weight = _PENALTY - min((m.scores[i] for i in self.arcs.values()), default=0.0)
        self.steps: dict[tuple[str, str], bool] = {}
        # Length of the longest piece that begins with two given characters.
        self.reach: dict[str, int] = {}
        for p in self.arcs:
            self.reach[p[:2]] = max(self.reach.get(p[:2], 1), len(p))
        # Where words may be cut: no piece crosses from another character to a space.
        self.cuttable = not any(SPACE in p.lstrip(SPACE) for p in self.arcs)
        self.cut_lines = self.cuttable and not any("\n" in p for p in self.arcs)

    # Paths -----------------------------------------------------------------------------------------------

    def merge(self, text: str) -> list[str]:
        """Join the best-scored neighbours, leftmost first, until no two make a piece."""
        parts = list(text)
        while True:
            best = None
            for i in range(len(parts) - 1):
                piece = self.arcs.get(parts[i] + parts[i + 1])
                if piece is not None and (best is None or self.model.scores[piece] > best[0]):
                    best = (self.model.scores[piece], i)
            if best is None:
                return parts
            parts[best[1] : best[1] + 2] = [parts[best[1]] + parts[best[1] + 1]]

    def step(self, left: str, right: str) -> bool:
        """Whether a BPE path may go from piece ``left`` (empty: the start) to piece ``right``."""
        known = self.steps.get((left, right))
        if known is None:
            if len(self.steps) >= WORDS_KEPT:
                self.steps.clear()
            known = self.steps[left, right] = self.merge(left + right) == [p for p in (left, right) if p]
        return known

    def bpe_path(self, text: str) -> list[str]:
        """The path of finite weight, found depth first, longest arcs first.

        No other path of finite weight leads to a position of the lattice than the one
        that was followed there, so a position without a way on is never entered again.
        """
        arcs, reach, end = self.arcs, self.reach, len(text)
        path, at, dead = [""], 0, set()
        size = min(reach.get(text[:2], 1), end)
        while at < end:
            last = path[-1]
            while size:
                piece = text[at : at + size]
                if (size == 1 or piece in arcs) and at + size not in dead and self.step(last, piece):
                    break
                size -= 1
            if size:
                path.append(piece)
                at += size
                size = min(reach.get(text[at : at + 2], 1), end - at)
            else:
                dead.add(at)
                size = len(path.pop())
                at -= size
                size -= 1
        return path[1:]

    def unigram_path(self, text: str) -> list[str]:
        """The path of least total weight."""
        weight, last = [0.0] + [math.inf] * len(text), [""] * (len(text) + 1)
        for end in range(1, len(text) + 1):
            for start in range(max(0, end - self.longest), end):
                piece = text[start:end]
                arc = self.arcs.get(piece)
                if arc is None and end - start > 1:
                    continue
                w = weight[start] + (self.unknown_weight if arc is None else -self.model.scores[arc])
                if w < weight[end]:
                    weight[end], last[end] = w, piece
        path, end = [], len(text)
        while end:
            path.append(last[end])
            end -= len(last[end])
        return path[::-1]

    def word(self, text: str) -> bytes:
        """Ids of one word; a character without a piece becomes its bytes, or the unknown piece."""
        ids: list[int] = []
        after_unknown = False
        for piece in (self.bpe_path if self.model.bpe else self.unigram_path)(text):
            arc = self.arcs.get(piece)
            if arc is not None:
                ids.append(arc)
            elif self.model.byte_fallback:
                ids += [self.byte_ids[b] for b in piece.encode()]
            elif not after_unknown:
                ids.append(self.unknown)
            after_unknown = arc is None
        return array("i", ids).tobytes()

    # Texts -----------------------------------------------------------------------------------------------

    def split(self, text: str) -> list[str]:
        """The normalised text, cut where no piece can cross."""
        if self.model.squeeze_spaces:
            text = re.sub(" +", " ", text).strip(" ")
        if not text:
            return []
        lead = SPACE if self.model.leading_space else ""
        if self.cut_lines and "  " not in text and SPACE not in text and "\0" not in text and text[0] != " ":
            cut = text.replace(" ", "\0" + SPACE).replace("\n", "\0\n\0")
            return [w for w in (lead + cut).split("\0") if w]
        text = lead + text.replace(" ", SPACE)
        return re.findall(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+", text) if self.cuttable else [text]

    def encode(self, text: str) -> bytes:
        known, out = self.words, []
        for w in self.split(text):
            ids = known.get(w)
            if ids is None:
                ids = self.word(w)
                if len(w) <= 64:
                    if len(known) >= WORDS_KEPT:
                        known.clear()
                    known[w] = ids
            out.append(ids)
        return b"".join(out)


@dataclass
class Decoder:
    """Writes piece ids back as text, many documents at a time."""

    model: Model

    def __post_init__(self) -> None:
        spelled = [
            bytes([int(p[3:-1], 16)]) if kind == _BYTE else p.replace(SPACE, " ").encode() if kind == _NORMAL else " ⁇ ".encode() if kind == _UNKNOWN else b""
            for p, kind in zip(self.model.pieces, self.model.kinds, strict=True)
        ]
        self.letters = np.frombuffer(b"".join(spelled), np.uint8)
        self.sizes = np.array([len(s) for s in spelled], np.int64)
        self.begins = np.concatenate([[0], np.cumsum(self.sizes)[:-1]])

    def decode(self, ids: np.ndarray) -> str:
        sizes = self.sizes[ids]
        ends = np.cumsum(sizes)
        at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.begins[ids] - ends + sizes, sizes)
        text = self.letters[at].tobytes().decode("utf-8", "replace")
        return text[1:] if self.model.leading_space and text.startswith(" ") else text


_COMPILED: dict[Model, Transducer] = {}


def _compiled(model: Model) -> Transducer:
    """The worker's transducer of this model, kept from task to task."""
    if model not in _COMPILED:
        _COMPILED.clear()
        _COMPILED[model] = Transducer(model)
    return _COMPILED[model]


def encode(docs: DataFrame, model: Model, text: str = "text", ids: str = "piece_ids") -> DataFrame:
    """Add the piece ids of a text column; any column called ``ids`` is replaced.

    A null text has null ids and an empty text an empty list. Texts are encoded whole.
    """

    def make(batch: pa.RecordBatch) -> list[pa.Array]:
        fst = _compiled(model)
        column = batch.column(text)
        packed = [None if t is None else fst.encode(t) for t in column.to_pylist()]
        offsets = np.cumsum([0, *(len(p or b"") // 4 for p in packed)]).astype(np.int32)
        values = pa.Array.from_buffers(pa.int32(), int(offsets[-1]), [None, pa.py_buffer(b"".join(p or b"" for p in packed))])
        return [pa.ListArray.from_arrays(pa.array(offsets), values, mask=pa.array([p is None for p in packed]))]

    return with_columns(docs, [T.StructField(ids, T.ArrayType(T.IntegerType(), False))], make, PART_BYTES)


def decode(docs: DataFrame, model: Model, ids: str = "piece_ids", text: str = "decoded") -> DataFrame:
    """Add the text that a column of piece ids spells; null ids give a null text."""

    def make(batch: pa.RecordBatch) -> list[pa.Array]:
        decoder = Decoder(model)
        column = batch.column(ids)
        values, offsets = column.values.to_numpy(zero_copy_only=False), column.offsets.to_numpy()
        spans = zip(offsets[:-1], offsets[1:], column.is_valid().to_pylist(), strict=True)
        return [pa.array([decoder.decode(values[a:b]) if ok else None for a, b, ok in spans], pa.string())]

    return with_columns(docs, [T.StructField(text, T.StringType())], make, PART_BYTES)


def encoded_documents(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Piece ids of every whole document, and whether decoding them gives back its text."""
    model = load_model(model_path or default_model_path())
    coded = decode(encode(read_table(spark, data_dir, "documents").select("doc_id", "text"), model), model)
    return coded.select("doc_id", "piece_ids", F.size("piece_ids").alias("n_pieces"), (F.col("decoded") == F.col("text")).alias("decodes_back"))
