"""Byte-pair encoding as a streaming transducer, and its decoding.

Merges are applied to a sliding window of symbols.  How far a symbol can influence tokens to
its left follows from the merge list alone; tokens that lie further back are final and leave
the window, so a word of any length is encoded in constant memory.
"""

from __future__ import annotations

import codecs
import functools
import heapq
import json
import os
import unicodedata
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.sources.tables import read_table

WORD_END = "</w>"
#: Texts are read in pieces of about so many characters, cut before a space.
_PIECE = 1 << 16
#: Each Python worker remembers the ids of so many words, none of them longer than this.
_REMEMBERED, _REMEMBERED_LENGTH = 200_000, 64
#: Up to so many symbols, searching a list for the next merge beats keeping a heap.
_SHORT = 64
#: Texts whose ids are held at once.
_ROWS = 128


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte: itself if printable in Latin-1,
    else the next free one from U+0100."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


def sufficient_lookahead(merges: Iterable[tuple[str, str]]) -> int:
    """How many symbols to the right of a token can still change it.

    A symbol that arrives late changes the token before it by merging with it; the token
    before that one then lacks a partner or finds another, and so on.  Each such step needs a
    merge later in the list than the one before, whose right part begins with the left part
    of the one before.  The bound is the longest such chain, measured in symbols.  It holds
    if every token is made by one merge, listed after those of its parts, as training
    produces them; any other list is refused.
    """
    size, first_part, reach = {}, {}, {}
    for left, right in merges:
        token = left + right
        if token in size or token in reach:
            raise ValueError(f"the merge that makes {token!r} is repeated or comes after its use")
        chain, part = 0, right
        while part is not None:
            chain = max(chain, reach.get(part, 0))
            part = first_part.get(part)
        reach[left] = max(reach.get(left, 0), size.get(left, 1) + chain)
        reach.setdefault(right, 0)
        size[token], first_part[token] = size.get(left, 1) + size.get(right, 1), left
    return max(reach.values(), default=0)


class Encoder(dict):
    """Encodes text with a tokenizer file of byte symbols, word ends and lower case.

    As a mapping it holds the packed ids of words seen before.
    """

    def __init__(self, tokenizer_json: str):
        super().__init__()
        spec = json.loads(tokenizer_json)
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m)
                  for m in spec["model"]["merges"]]
        self.ranks = {pair: rank for rank, pair in enumerate(merges)}
        self.made = [left + right for left, right in merges]
        self.lookahead = sufficient_lookahead(merges)
        self.packed = {token: np.uint32(i).astype("<u4").tobytes()
                       for token, i in spec["model"]["vocab"].items()}
        self.symbols = dict(enumerate(byte_symbols()))
        self.words = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.packed |= {token: np.uint32(i).astype("<u4").tobytes() for token, i in added.items()}
        self.added = regex.compile("(" + "|".join(map(regex.escape, added)) + ")") if added else None

    def merged(self, symbols: list[str]) -> list[str]:
        """Apply the merges, first in the list first, to a sequence of symbols."""
        return self._merged_short(symbols) if len(symbols) <= _SHORT else self._merged_long(symbols)

    def _merged_short(self, symbols: list[str]) -> list[str]:
        """Search all pairs for the next merge, which is the quickest for few of them."""
        rank, none = self.ranks.get, len(self.ranks)
        parts = list(symbols)
        due = [rank(pair, none) for pair in zip(parts, parts[1:])]
        while due and (first := min(due)) < none:
            i = due.index(first)
            parts[i] = self.made[first]
            del parts[i + 1], due[i]
            if i < len(due):
                due[i] = rank((parts[i], parts[i + 1]), none)
            if i:
                due[i - 1] = rank((parts[i - 1], parts[i]), none)
        return parts

    def _merged_long(self, symbols: list[str]) -> list[str]:
        """Keep the pairs in a heap, so that the time hardly grows faster than their number."""
        parts, after, before = list(symbols), [*range(1, len(symbols) + 1)], [*range(-1, len(symbols) - 1)]
        ranks, end = self.ranks, len(parts)
        due = [(ranks[pair], i) for i, pair in enumerate(zip(parts, parts[1:])) if pair in ranks]
        heapq.heapify(due)
        while due:
            rank, i = heapq.heappop(due)
            j = after[i]
            if j == end or not parts[i] or ranks.get((parts[i], parts[j])) != rank:
                continue
            parts[i] += parts[j]
            parts[j] = ""
            after[i] = after[j]
            if after[i] < end:
                before[after[i]] = i
            for left, right in ((before[i], i), (i, after[i])):
                if left >= 0 and right < end and (parts[left], parts[right]) in ranks:
                    heapq.heappush(due, (ranks[parts[left], parts[right]], left))
        return [part for part in parts if part]

    def tokens(self, symbols: Iterable[str]) -> Iterator[str]:
        """The tokens of a stream of symbols, each given out once nothing can change it."""
        window = []
        for symbol in symbols:
            window.append(symbol)
            if len(window) > 4 * self.lookahead + 1024:
                done = 0
                for token in self.merged(window):
                    length = len(token.removesuffix(WORD_END))
                    if done + length > len(window) - self.lookahead:
                        break
                    yield token
                    done += length
                del window[:done]
        yield from self.merged(window)

    def _word_symbols(self, word: str) -> list[str]:
        data = word.encode("utf-8", "surrogatepass")
        symbols = list(data.decode("latin-1").translate(self.symbols))
        symbols[-1] += WORD_END
        return symbols

    def __missing__(self, word: str) -> bytes:
        symbols = self._word_symbols(word)
        if len(word) > _REMEMBERED_LENGTH:
            return b"".join(map(self.packed.__getitem__, self.tokens(symbols)))
        if len(self) >= _REMEMBERED:
            self.clear()
        # A word this short fits the window, so its tokens need no stream.
        ids = self[word] = b"".join(map(self.packed.__getitem__, self.merged(symbols)))
        return ids

    def encode(self, text: str) -> Iterator[bytes]:
        """Ids of ``text``, piece by piece, as little-endian unsigned 32-bit integers."""
        for i, part in enumerate(self.added.split(text) if self.added else [text]):
            if i % 2:
                yield self.packed[part]
                continue
            start = 0
            while start < len(part):
                end = part.find(" ", start + _PIECE)
                end = len(part) if end < 0 else end
                # Capital sigma has two lower-case forms; the one inside words is meant.
                piece = unicodedata.normalize("NFC", part[start:end]).replace("Σ", "σ").lower()
                yield b"".join(map(self.__getitem__, self.words.findall(piece)))
                start = end


class Decoder:
    """Turns ids back into text, a part at a time.

    Between parts it keeps the bytes of an unfinished character and whether a separator is
    due.  A tokenizer file without a decoder joins its tokens as they are written, with a
    space between; one with a byte-level decoder puts the bytes together that they stand for.
    """

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        vocab = spec["model"]["vocab"] | {t["content"]: t["id"] for t in spec["added_tokens"]}
        byte_level = (spec.get("decoder") or {}).get("type") == "ByteLevel"
        self.separator = b"" if byte_level else b" "
        byte_of = {symbol: byte for byte, symbol in enumerate(byte_symbols())}
        self.pieces = {}
        for token, i in vocab.items():
            plain = not byte_level or any(c not in byte_of for c in token)
            self.pieces[i] = token.encode() if plain else bytes(byte_of[c] for c in token)
        self.restart()

    def restart(self) -> None:
        self.utf8 = codecs.getincrementaldecoder("utf-8")("replace")
        self.due = b""

    def push(self, ids: bytes) -> str:
        """The text that ``ids`` add to what was pushed before."""
        if not ids:
            return ""
        data = self.separator.join(map(self.pieces.__getitem__, np.frombuffer(ids, "<u4").tolist()))
        data, self.due = self.due + data, self.separator
        return self.utf8.decode(data)

    def finish(self) -> str:
        """What an unfinished character at the end leaves; the next push starts a new text."""
        rest = self.utf8.decode(b"", final=True)
        self.restart()
        return rest


@functools.lru_cache(maxsize=2)
def coder(tokenizer_json: str) -> tuple[Encoder, Decoder]:
    """One encoder and decoder per Python worker, so that words stay remembered."""
    return Encoder(tokenizer_json), Decoder(tokenizer_json)


def read_tokenizer(spark: SparkSession, path: str) -> str:
    """A tokenizer file's content, from the driver's disk or any store that Spark can read."""
    if "://" not in path:
        with open(path, encoding="utf-8") as file:
            return file.read()
    return spark.read.text(path, wholetext=True).first()[0]


def encode_and_decode(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Encode each whole text, and decode the ids again.

    Returns one row per row of ``docs``: the id, ``n_tokens`` (long), ``ids`` (binary, the ids
    as little-endian unsigned 32-bit integers) and ``decoded`` (string).  A NULL or empty
    text has no tokens and decodes to an empty string.  Special tokens that are written out
    in a text become their ids.  Other columns of ``docs`` are not read.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    # A tokenizer file has a fixed size of a few megabytes.
    shared = docs.sparkSession.sparkContext.broadcast(read_tokenizer(docs.sparkSession, tokenizer_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, decoder = coder(shared.value)
        for batch in (b.slice(i, _ROWS) for b in batches for i in range(0, len(b), _ROWS)):
            ids, texts = [], []
            for text in batch.column("text"):
                parts = list(encoder.encode(text.as_py() or ""))
                texts.append("".join(map(decoder.push, parts)) + decoder.finish())
                ids.append(b"".join(parts))
            counts = pa.array([len(x) // 4 for x in ids], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), counts, pa.array(ids, pa.binary()), pa.array(texts, pa.string())],
                ["id", "n_tokens", "ids", "decoded"])

    kind = rows.schema["id"].dataType.simpleString()
    coded = rows.mapInArrow(run, f"id {kind}, n_tokens long, ids binary, decoded string")
    return coded.withColumnRenamed("id", id_col)


def word_tokenizer_path() -> str:
    """The tokenizer file for lower-case words in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_token_digests(spark: SparkSession, table_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text for every document."""
    coded = encode_and_decode(read_table(spark, table_dir, "documents"), word_tokenizer_path())
    return coded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
