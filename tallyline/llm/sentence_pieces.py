"""SentencePiece ids with the place of every piece in the original text.

A SentencePiece model changes a text before it cuts it: a compiled character
map replaces character sequences, white space is trimmed or marked, and a
space is put in front.  The library gives no ids together with byte places of
the text as it was, so the change is made here: at every place the longest
sequence that the map knows is replaced, all else is kept, and each byte of the
changed text remembers the byte it came from.  The library then only cuts the
changed text into pieces, and their ends are carried back through these
memories.  The ids equal those of the library's own ``encode``.

Null texts are empty; an empty text has no pieces.  Models with user-defined
symbols or with the space at the end of words are refused.
"""

from __future__ import annotations

import os
import re
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from tallyline.llm.storage import kept_in_worker, map_arrow
from tallyline.sources.tables import read_table

SPACE_MARK = "▁"
CUT_ONLY = {"precompiled_charsmap": b"", "add_dummy_prefix": False, "remove_extra_whitespaces": False,
            "escape_whitespaces": False}


def character_map(compiled: bytes) -> dict[str, str]:
    """The replacements in a compiled map: the size of a double-array trie, the trie, and the new texts, each ended by NUL."""
    if not compiled:
        return {}
    size = int.from_bytes(compiled[:4], "little")
    units, texts = np.frombuffer(compiled[4:4 + size], "<u4").astype(np.int64), compiled[4 + size:]
    first_child = np.arange(len(units)) ^ (units >> 10) << ((units & 1 << 9) >> 6)
    found, bases, keys = {}, first_child[:1], [b""]
    while keys:  # some thousand nodes at a time, with all their children
        nodes = bases[-4096:, None] ^ np.arange(1, 256)
        known = units.take(nodes, mode="clip") & (1 << 31 | 0xFF) == np.arange(1, 256)
        parent, byte = np.nonzero(known & (nodes < len(units)))
        nodes, above = nodes[parent, byte], keys[-4096:]
        below = [above[p] + bytes([b + 1]) for p, b in zip(parent.tolist(), byte.tolist(), strict=True)]
        for k in np.flatnonzero(units[nodes] >> 8 & 1).tolist():
            start = int(units[first_child[nodes[k]]]) & (1 << 31) - 1
            found[below[k].decode()] = texts[start:texts.index(b"\0", start)].decode()
        bases, keys = np.append(bases[:-4096], first_child[nodes]), keys[:-4096] + below
    return found


class PieceEncoder:
    """Texts to ids and byte places, by the settings of one model."""

    def __init__(self, model: bytes):
        settings = sentencepiece_model_pb2.ModelProto.FromString(model)
        kinds = sentencepiece_model_pb2.ModelProto.SentencePiece
        if settings.trainer_spec.treat_whitespace_as_suffix or any(p.type == kinds.USER_DEFINED for p in settings.pieces):
            raise ValueError("models with user-defined symbols or the space at the end of words are not supported")
        rules = settings.normalizer_spec
        self.prefix, self.trim, self.mark = rules.add_dummy_prefix, rules.remove_extra_whitespaces, rules.escape_whitespaces
        self.map = character_map(rules.precompiled_charsmap)
        self.longest = max(map(len, self.map), default=0)
        self.sizes = np.array([1 if p.type == kinds.BYTE else len(p.piece.encode()) for p in settings.pieces])
        self.unknown = next(k for k, p in enumerate(settings.pieces) if p.type == kinds.UNKNOWN)
        for name, value in CUT_ONLY.items():
            setattr(rules, name, value)
        self.cutter = SentencePieceProcessor(model_proto=settings.SerializeToString())

    @cached_property
    def candidates(self) -> re.Pattern:
        """Places where a replaced sequence may begin: its only character, or its first two."""
        def any_of(characters):
            return "[" + "".join(map(re.escape, sorted(set(characters)))) + "]" if characters else "(?!)"

        several = [key for key in self.map if len(key) > 1]
        return re.compile(any_of([key for key in self.map if len(key) == 1]) + "|"
                          + any_of([key[0] for key in several]) + "(?=" + any_of([key[1] for key in several]) + ")")

    def replaced(self, text: str) -> tuple[str, np.ndarray]:
        """The text after longest-prefix replacement, and for each of its bytes and its end the byte it came from."""
        parts, sources, done, at, byte = [], [], 0, 0, 0

        def keep(end: int) -> None:
            nonlocal byte
            kept = text[done:end]
            size = len(kept.encode())
            parts.append(kept)
            sources.append(np.arange(byte, byte + size))
            byte += size

        while self.map and (place := self.candidates.search(text, at)):
            at = place.start()
            size = next((n for n in range(self.longest, 0, -1) if text[at:at + n] in self.map and at + n <= len(text)), 0)
            if size:
                keep(at)
                new, at = self.map[text[at:at + size]], at + size
                parts.append(new)
                sources.append(np.full(len(new.encode()), byte))
                byte += len(text[at - size:at].encode())
                done = at
            else:
                at += 1
        keep(len(text))
        return "".join(parts), np.concatenate([*sources, [byte]])

    def normalize(self, text: str) -> tuple[bytes, np.ndarray]:
        """The text as the model cuts it, in UTF-8, and the byte of ``text`` behind each byte and behind the end."""
        changed, source = self.replaced(text)
        data = np.frombuffer(changed.encode(), np.uint8)
        space = data == 32
        if self.trim:
            kept = ~space | ~np.concatenate([[True], space[:-1]])  # the first space of each run, none in front
            data, source, space = data[kept], source[np.append(kept, True)], space[kept]
        if not len(data):
            return b"", source[-1:]
        if self.prefix:
            data, space = np.append(np.uint8(32), data), np.append(True, space)
            source = np.append(source[0], source)
        changed, mark = data.tobytes(), b" "
        if self.mark:
            mark = SPACE_MARK.encode()
            changed, source = changed.replace(b" ", mark), np.repeat(source, np.append(np.where(space, len(mark), 1), 1))
        end = len(changed)
        while self.trim and changed.endswith(mark, 0, end):
            end -= len(mark)
        return changed[:end], source[:end + 1]

    def encode(self, text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids, and the first byte and the end of each piece in the UTF-8 form of ``text``.

        Each byte piece covers its own byte; a space that the model adds covers none.
        """
        cut, source = self.normalize(text or "")
        ids = np.array(self.cutter.encode(cut.decode()) if cut else [], np.int32)
        if (ids == self.unknown).any():
            pieces = self.cutter.encode(cut.decode(), return_type="proto").pieces
            sizes = np.array([len(p.surface.encode()) for p in pieces])
        else:
            sizes = self.sizes[ids]
        ends = np.cumsum(sizes)
        return ids, source[ends - sizes], source[ends]


def encode_pieces(documents: DataFrame, model_file: str, end_id: int | None = None) -> DataFrame:
    """``doc_id, ids, starts, ends`` of every row: ids, and the bytes of the text that each piece covers.

    ``end_id`` closes each list of ids and covers nothing.
    """
    with open(model_file, "rb") as file:
        model = file.read()

    def encode(batches):
        encoder = kept_in_worker(PieceEncoder, model)
        for batch in batches:
            found = [encoder.encode(t) for t in batch.column("text").to_pylist()]
            if end_id is not None:
                found = [(np.append(i, np.int32(end_id)), np.append(a, b[-1:] if len(b) else 0),
                          np.append(b, b[-1:] if len(b) else 0)) for i, a, b in found]
            offsets = pa.array(np.cumsum([0, *(len(i) for i, _, _ in found)]), pa.int32())
            lists = [pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(values) if values else [], kind))
                     for values, kind in zip(list(zip(*found, strict=True)) or [()] * 3,
                                             (pa.int32(), pa.int64(), pa.int64()), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *lists], ["doc_id", "ids", "starts", "ends"])

    return map_arrow(documents.select("doc_id", "text"), encode,
                     "doc_id bigint, ids array<int>, starts array<bigint>, ends array<bigint>")


def decode_pieces(encoded: DataFrame, model_file: str) -> DataFrame:
    """``encoded`` with the column ``decoded``: the text that its ``ids`` stand for."""
    with open(model_file, "rb") as file:
        model = file.read()

    def decode(batches):
        processor = kept_in_worker(SentencePieceProcessor.from_proto, model)
        for batch in batches:
            texts = pa.array([processor.decode(ids) for ids in batch.column("ids").to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], [*batch.schema.names, "decoded"])

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return map_arrow(encoded, decode, f"{columns}, decoded string")


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's ids and of the text they decode to, with the byte-fallback model of ``TOKENIZER_DIR``.

    ``covered_bytes`` counts the bytes of the text that lie in some piece.
    """
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = encode_pieces(read_table(spark, tables_dir, "documents"), model_file, end_id=2)
    covered = F.aggregate(F.zip_with("starts", "ends", lambda a, b: b - a), F.lit(0).cast("long"), lambda n, size: n + size)
    digests = encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                             F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                             covered.alias("covered_bytes"), "ids")
    return decode_pieces(digests, model_file).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"), "covered_bytes")
