"""SentencePiece encoding and decoding of whole text columns by suffix-array matching.

A batch's texts are cut before each run of spaces, which no piece crosses, and
every distinct part is spelled once in one byte string.  The suffixes of that
string are sorted; a binary search for each piece of the model gives the range
of its occurrences, which are the edges of the segmentation graph.  They are
relaxed piece by piece in the model's merge order, and from left to right
within a piece: an edge is taken when exactly two chosen tokens fill it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor

from orderlake.llm.textbytes import SliceHasher, ragged_index, text_chunks

_SPACE = 0x20
# Never part of UTF-8 text.
_GAP = 0xFF
_MARK = "▁"
# Suffixes are sorted by their first bytes; longer pieces compare the rest.
_KEY_BYTES = 8
_CHUNK_BYTES = 4 << 20


@dataclass
class PieceTable:
    """A model's pieces as bytes, in merge order, for one byte-pair model with byte fallback.

    Tasks get its fields, which they can read without this package, and build it anew.
    """

    texts: list[bytes]
    """Bytes of every id, with a plain space for the model's space mark; empty for control pieces."""
    order: list[int]
    """Ids of pieces of two characters or more, best merge first."""
    single: dict[bytes, int]
    """Ids of the pieces of one character."""
    byte_ids: np.ndarray
    """Ids of the 256 single-byte pieces."""
    model: bytes

    @classmethod
    def load(cls, path: str) -> PieceTable:
        with open(path, "rb") as file:
            model = file.read()
        processor = SentencePieceProcessor(model_proto=model)
        texts, merges, single, byte_ids = [], [], {}, np.full(256, -1)
        for i in range(processor.get_piece_size()):
            piece = processor.id_to_piece(i)
            if processor.is_byte(i):
                byte_ids[int(piece[3:5], 16)] = i
                texts.append(bytes([int(piece[3:5], 16)]))
            elif processor.is_control(i) or processor.is_unknown(i) or processor.is_unused(i):
                texts.append(b"")
            else:
                texts.append(piece.replace(_MARK, " ").encode())
                if len(piece) == 1:
                    single[texts[-1]] = i
                else:
                    merges.append((-processor.get_score(i), i))
        if (byte_ids < 0).any():
            raise ValueError("the model has no byte fallback")
        return cls(texts, [i for _, i in sorted(merges)], single, byte_ids, model)


def _suffix_keys(data: np.ndarray) -> np.ndarray:
    """The first eight bytes from every position on, as numbers that sort like the bytes."""
    padded = np.concatenate([data, np.zeros(_KEY_BYTES, np.uint8)]).astype(np.uint64)
    keys = np.zeros(len(data), np.uint64)
    for step in range(_KEY_BYTES):
        keys = (keys << np.uint64(8)) | padded[step : step + len(data)]
    return keys


def _piece_bounds(piece: bytes) -> tuple[int, int]:
    head = piece[:_KEY_BYTES]
    return (int.from_bytes(head.ljust(_KEY_BYTES, b"\x00"), "big"), int.from_bytes(head.ljust(_KEY_BYTES, b"\xff"), "big"))


def segment(data: np.ndarray, table: PieceTable) -> tuple[np.ndarray, np.ndarray]:
    """Start and id of every token in text parts that are separated by ``_GAP`` bytes.

    Characters without a piece have id -1.
    """
    keys = _suffix_keys(data)
    suffixes = np.argsort(keys, kind="stable").astype(np.int32)
    sorted_keys = keys[suffixes]
    bounds = np.array([_piece_bounds(table.texts[i]) for i in table.order], np.uint64)
    begins = np.searchsorted(sorted_keys, bounds[:, 0], "left")
    ends = np.searchsorted(sorted_keys, bounds[:, 1], "right")

    # Every character is a token at first; next_token is 0 where none starts.
    starts = np.flatnonzero(((data & 0xC0) != 0x80) & (data != _GAP))
    next_token = np.zeros(len(data) + 1, np.int32)
    sizes = np.select([data[starts] < 0x80, data[starts] < 0xE0, data[starts] < 0xF0], [1, 2, 3], 4)
    next_token[starts] = starts + sizes
    token_ids = np.full(len(data), -1, np.int32)
    for character, i in table.single.items():
        low, high = _piece_bounds(character)
        token_ids[suffixes[np.searchsorted(sorted_keys, np.uint64(low)) : np.searchsorted(sorted_keys, np.uint64(high), "right")]] = i

    for i, begin, end in zip(table.order, begins, ends):
        if begin == end:
            continue
        piece, at = table.texts[i], suffixes[begin:end]
        middle = next_token[at]
        fits = (middle > 0) & (next_token[middle] == at + len(piece))
        for skip in range(_KEY_BYTES, len(piece), _KEY_BYTES):
            low, high = _piece_bounds(piece[skip:])
            rest = keys[np.minimum(at + skip, len(keys) - 1)]
            fits &= (rest >= np.uint64(low)) & (rest <= np.uint64(high))
        at = at[fits]
        if not len(at):
            continue
        at = np.sort(at)
        middle = next_token[at]
        if (overlaps := at[1:] == middle[:-1]).any():
            # Of occurrences that chain together, every second one from the left is taken.
            place = np.arange(len(at))
            opens = np.maximum.accumulate(np.where(np.append(True, ~overlaps), place, 0))
            at = at[(place - opens) % 2 == 0]
            middle = next_token[at]
        next_token[middle] = 0
        next_token[at] = at + len(piece)
        token_ids[at] = i
    starts = np.flatnonzero(next_token[:-1])
    return starts, token_ids[starts]


def _encode_parts(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, table: PieceTable) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of the given slices, and each slice's first token index."""
    lengths = ends - starts
    spelled = np.full(int((lengths + 1).sum()), _GAP, np.uint8)
    first = np.cumsum(lengths + 1) - (lengths + 1)
    spelled[ragged_index(first, lengths)] = data[ragged_index(starts, lengths)]
    at, ids = segment(spelled, table)
    # Characters without a piece are spelled as single bytes.
    unknown = ids < 0
    sizes = np.where(unknown, np.select([spelled[at] < 0x80, spelled[at] < 0xE0, spelled[at] < 0xF0], [1, 2, 3], 4), 1)
    index = ragged_index(at, sizes)
    ids = np.where(np.repeat(unknown, sizes), table.byte_ids[spelled[index]], np.repeat(ids, sizes))
    return ids.astype(np.int32), np.searchsorted(index, np.append(first, len(spelled)))


def encode_bytes(data: np.ndarray, offsets: np.ndarray, table: PieceTable) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of every text, and each text's first token index.

    Each text must already begin with the space that the model puts before it.
    """
    spaces = data == _SPACE
    opens = spaces.copy()
    opens[1:] &= ~spaces[:-1]
    opens[offsets[:-1][offsets[:-1] < len(data)]] = True
    starts = np.flatnonzero(opens)
    ends = np.append(starts[1:], len(data))[: len(starts)]
    _, at, part = np.unique(SliceHasher(data)(starts, ends), return_index=True, return_inverse=True)
    ids, first = _encode_parts(data, starts[at], ends[at], table)
    # Several spaces in a row merge out of the usual order; the parts that hold them are few.
    counts = np.diff(first)
    longer = starts[at] + 1 < ends[at]
    doubled = np.flatnonzero(longer & (data[np.minimum(starts[at] + 1, len(data) - 1)] == _SPACE))
    if len(doubled):
        processor = SentencePieceProcessor(model_proto=table.model)
        extra = [processor.encode(data[starts[at[i]] + 1 : ends[at[i]]].tobytes().decode()) for i in doubled]
        begin = first[:-1].copy()
        begin[doubled] = len(ids) + np.cumsum([0, *map(len, extra)])[:-1]
        counts[doubled] = list(map(len, extra))
        ids = np.concatenate([ids, np.array([i for tokens in extra for i in tokens], np.int32)])
    else:
        begin = first[:-1]
    per_part = counts[part]
    total = np.concatenate([[0], np.cumsum(per_part)])
    return ids[ragged_index(begin[part], per_part)], total[np.searchsorted(starts, offsets)]


def decode_ids(ids: np.ndarray, first: np.ndarray, table: PieceTable) -> list[str]:
    """The text of every run of token ids, without the space put before it."""
    lengths = np.array([len(text) for text in table.texts])
    begins = np.cumsum(lengths) - lengths
    raw = np.frombuffer(b"".join(table.texts), np.uint8)[ragged_index(begins[ids], lengths[ids])].tobytes()
    bounds = np.concatenate([[0], np.cumsum(lengths[ids])])[first].tolist()
    return [raw[start + 1 : end].decode(errors="replace") for start, end in zip(bounds, bounds[1:])]


def _with_leading_space(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    filled = np.diff(offsets) > 0
    shifted = np.concatenate([[0], np.cumsum(filled)]) + offsets
    out = np.full(shifted[-1], _SPACE, np.uint8)
    out[np.arange(len(data)) + np.repeat(np.cumsum(filled), np.diff(offsets))] = data
    return out, shifted


def encode_texts(docs: DataFrame, model_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id, token_ids, n_tokens, decodes``: each whole text's tokens, and whether they give it back.

    ``model_path`` is a byte-pair SentencePiece model with byte fallback and no
    normalisation rules, readable by the driver.  NULL and empty texts have no
    tokens.  The model spells a space as U+2581, so this character in a text
    becomes a space before encoding and is not given back.
    """
    table = docs.sparkSession.sparkContext.broadcast(vars(PieceTable.load(model_path)))
    docs = docs.select(F.col(id_column).alias("doc_id"), F.translate(F.col(text_column), _MARK, " ").alias("text"),
                       F.coalesce(F.contains(F.col(text_column), F.lit(_MARK)), F.lit(False)).alias("marked"))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = PieceTable(**table.value)
        for batch in batches:
            for part, data, offsets in text_chunks(batch, "text", _CHUNK_BYTES):
                ids, first = encode_bytes(*_with_leading_space(data, offsets), pieces)
                decodes = pa.array(decode_ids(ids, first, pieces), pa.string())
                decodes = pc.and_not(pc.equal(decodes, pc.fill_null(part.column("text"), "")), part.column("marked"))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(ids)),
                     pa.array(np.diff(first)), decodes],
                    names=["doc_id", "token_ids", "n_tokens", "decodes"])

    schema = T.StructType([docs.schema["doc_id"], T.StructField("token_ids", T.ArrayType(T.IntegerType())),
                           T.StructField("n_tokens", T.LongType()), T.StructField("decodes", T.BooleanType())])
    return docs.mapInArrow(rows, schema)


def decode_tokens(tokens: DataFrame, model_path: str, id_column: str = "doc_id", ids_column: str = "token_ids") -> DataFrame:
    """``doc_id, text``: the text that each row's token ids spell; NULL gives an empty text."""
    table = tokens.sparkSession.sparkContext.broadcast(vars(PieceTable.load(model_path)))
    tokens = tokens.select(F.col(id_column).alias("doc_id"), F.coalesce(F.col(ids_column), F.array()).alias("token_ids"))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = PieceTable(**table.value)
        for batch in batches:
            column = batch.column("token_ids")
            first = np.concatenate([[0], np.cumsum(pc.list_value_length(column).to_numpy())])
            texts = decode_ids(column.flatten().to_numpy(), first, pieces)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], names=["doc_id", "text"])

    return tokens.mapInArrow(rows, T.StructType([tokens.schema["doc_id"], T.StructField("text", T.StringType())]))
