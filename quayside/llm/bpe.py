"""Byte-pair encoding as a streaming transducer, and decoding with a byte-to-text state machine.

The transducer reads the symbols of a word from left to right.  For every
position it knows the last token of the encoding of everything before that
position: the one token whose pair with the token before it encodes to itself.
Tokens of a merge list have a greatest length; a token still to come can begin
no further back than that (the *lookahead*).  Once the encodings that end inside
the lookahead share their beginning, that beginning is final and is emitted, so
memory depends on the merge list and not on the length of the text.
"""

from __future__ import annotations

import codecs
import json
import unicodedata
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from quayside.llm.texts import map_batches, slices

WORD_END = "</w>"
CACHED = 150_000
NEVER = 1 << 60
BLOCK_CHARS = 1 << 20
# White space of the tokenizer's split pattern (Unicode White_Space).
SPACE = "\\x09-\\x0d \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
_SPACES = regex.compile(f"[{SPACE}]+")
_SEPARATORS = regex.compile("[\\x1c-\\x1f]")


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    symbols = {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}
    return [symbols[b] for b in range(256)]


class MergeTransducer:
    """Streaming encoder for one merge list."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]]):
        self.ids = vocabulary
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(merges)}
        self.names = {i: token for token, i in vocabulary.items()}
        made = [a + b for a, b in self.ranks]
        self.lookahead = max((len(t.removesuffix(WORD_END)) for t in made), default=1)
        self._fits: dict[tuple[str, str], bool] = {}

    def merged(self, symbols: list[str]) -> list[str]:
        """Apply the merges to a short run of symbols by rank, leftmost first (changes the list)."""
        rank = self.ranks.get
        ranks = [rank(pair, NEVER) for pair in zip(symbols, symbols[1:])]
        while ranks and (least := min(ranks)) != NEVER:
            at = ranks.index(least)
            symbols[at : at + 2] = [symbols[at] + symbols[at + 1]]
            del ranks[at]
            if at:
                ranks[at - 1] = rank((symbols[at - 1], symbols[at]), NEVER)
            if at < len(ranks):
                ranks[at] = rank((symbols[at], symbols[at + 1]), NEVER)
        return symbols

    def fits(self, before: str, token: str) -> bool:
        """Whether ``token`` stays as it is after ``before`` (empty: at the start)."""
        known = self._fits.get((before, token))
        if known is None:
            if len(self._fits) > CACHED:
                self._fits.clear()
            symbols = [*before, *token.removesuffix(WORD_END)]
            if token.endswith(WORD_END):
                symbols[-1] += WORD_END
            known = self._fits[before, token] = self.merged(symbols) == ([before, token] if before else [token])
        return known

    def encode(self, symbols: Iterator[str]) -> Iterator[int]:
        """Token ids of one word, given as single symbols of which the last ends with the word-end mark."""
        reach = self.lookahead
        recent = ""  # the symbols from position ``base`` on
        base = end = 0
        last: dict[int, tuple[str, int]] = {0: ("", 0)}  # position: last token before it, where that begins
        for symbol in symbols:
            recent += symbol
            end += 1
            for begin in range(max(base, end - reach), end):
                token = recent[begin - base :]
                if token in self.ids and begin in last and self.fits(last[begin][0], token):
                    last[end] = (token, begin)
                    break
            if end - base >= 4 * reach:
                stable = self._shared(last, range(end - reach + 1, end + 1))
                if stable > base:
                    yield from self._tokens(last, base, stable)
                    recent = recent[stable - base :]
                    last = {at: entry for at, entry in last.items() if at >= stable}
                    base = stable
        yield from self._tokens(last, base, end)

    @staticmethod
    def _shared(last: dict[int, tuple[str, int]], ends: range) -> int:
        """The latest position that the encodings up to all ``ends`` pass through."""
        heads = {at for at in ends if at in last}
        while len(heads) > 1:
            latest = max(heads)
            heads.remove(latest)
            heads.add(last[latest][1])
        return heads.pop()

    def _tokens(self, last: dict[int, tuple[str, int]], base: int, end: int) -> list[int]:
        out = []
        while end > base:
            token, end = last[end]
            out.append(self.ids[token])
        return out[::-1]


def _ending(symbols: str) -> Iterator[str]:
    yield from symbols[:-1]
    yield symbols[-1] + WORD_END


class WordBpe:
    """Encoder and decoder for a byte-level BPE file with word ends (``tokenizers`` JSON)."""

    def __init__(self, model: str):
        spec = json.loads(model)
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["model"]["merges"]]
        self.transducer = MergeTransducer(spec["model"]["vocab"], merges)
        self.symbols = byte_symbols()
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.pieces = regex.compile(split["pattern"]["Regex"].replace("\\s", SPACE))
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_pattern = regex.compile("|".join(map(regex.escape, self.special)) or "(?!)")
        names = self.transducer.names | {i: t for t, i in self.special.items()}
        self.surface = [names.get(i, "").encode() for i in range(max(names) + 1)]
        self.packed = {token: i.to_bytes(4, "little") for token, i in spec["model"]["vocab"].items()}
        self._chunks = _Remembered(self.encode_chunk)
        self._pieces = _Remembered(self.encode_piece)

    def encode_chunk(self, chunk: str) -> bytes:
        """Ids of a run without white space, packed as little-endian unsigned 32-bit integers."""
        if not chunk.isascii():
            chunk = "".join(c.lower() for c in unicodedata.normalize("NFC", chunk))
        return b"".join(map(self._pieces.__getitem__, self.pieces.findall(chunk.lower() if chunk.isascii() else chunk)))

    def encode_piece(self, piece: str) -> bytes:
        """Packed ids of one word of the split pattern."""
        symbols = piece if piece.isascii() and piece.isprintable() else piece.encode().decode("latin-1").translate(self.symbols)
        if len(symbols) > self.transducer.lookahead:
            return np.fromiter(self.transducer.encode(_ending(symbols)), "<u4").tobytes()
        # The word ends before any of its tokens could be final: merge it as a whole.
        tokens = self.transducer.merged([*symbols[:-1], symbols[-1] + WORD_END])
        return b"".join(map(self.packed.__getitem__, tokens))

    def encode(self, text: str) -> bytes:
        """Packed ids of a whole text; strings of special tokens become those tokens."""
        out = []
        at = 0
        if "<|" in text:
            for match in self.special_pattern.finditer(text):
                out += [self._plain(text[at : match.start()]), np.array([self.special[match[0]]], "<u4").tobytes()]
                at = match.end()
        return b"".join([*out, self._plain(text[at:] if at else text)])

    def _plain(self, text: str) -> bytes:
        if _SEPARATORS.search(text):  # str.split() takes these for white space, the tokenizer does not
            return b"".join(map(self._chunks.__getitem__, filter(None, _SPACES.split(text))))
        return b"".join(map(self._chunks.__getitem__, text.split()))


class _Remembered(dict):
    """Packed ids of strings seen before; long strings are not kept."""

    def __init__(self, encode: Callable[[str], bytes]):
        self.encode = encode

    def __missing__(self, string: str) -> bytes:
        ids = self.encode(string)
        if len(string) <= 40:
            if len(self) >= CACHED:
                self.clear()
            self[string] = ids
        return ids


class TextDecoder:
    """Turns token ids into text piece by piece.

    The state is the bytes of an unfinished character and whether a token came
    before.  With ``separated`` (files that define no decoder) the tokens' own
    spellings are joined by a space; otherwise byte symbols become the bytes
    they stand for and word ends become spaces.
    """

    def __init__(self, bpe: WordBpe, separated: bool = True):
        self.separated = separated
        self.started = False
        self.state = codecs.getincrementaldecoder("utf-8")("replace")
        if separated:
            self.table = bpe.surface
        else:
            value = {symbol: byte for byte, symbol in enumerate(bpe.symbols)}
            self.table = [
                token if i in bpe.special.values() else bytes(value[c] for c in token.decode().removesuffix(WORD_END)) + b" " * token.endswith(WORD_END.encode())
                for i, token in enumerate(bpe.surface)
            ]

    def feed(self, ids: list[int], final: bool = False) -> str:
        data = (b" " if self.separated else b"").join(map(self.table.__getitem__, ids))
        if self.separated and self.started and ids:
            data = b" " + data
        self.started = self.started or bool(ids)
        return self.state.decode(data, final)


def decode(bpe: WordBpe, packed: bytes, separated: bool = True) -> str:
    """Text of packed ids, decoded in blocks."""
    decoder = TextDecoder(bpe, separated)
    ids = np.frombuffer(packed, "<u4")
    parts = [decoder.feed(ids[at : at + BLOCK_CHARS].tolist()) for at in range(0, len(ids), BLOCK_CHARS)]
    return "".join([*parts, decoder.feed([], True)])


def encode_documents(docs: DataFrame, model: str) -> DataFrame:
    """Encode and decode the text of every document.

    ``model`` is the content of the tokenizer file; it is sent to the executors,
    so they need no copy of the file.  Returns ``doc_id``, ``token_ids`` (little-endian
    unsigned 32-bit integers, 4 bytes each) and ``decoded``, one row per input row.
    Null and empty texts have no tokens and decode to an empty text.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = WordBpe(sent.value)  # anew for each task: a kept one would fill the worker during other jobs
        for rows, texts in slices(batches):
            ids = [bpe.encode(text.decode("utf-8", "replace")) for text in texts]
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), pa.array(ids, pa.binary()), pa.array([decode(bpe, i) for i in ids], pa.string())],
                ["doc_id", "token_ids", "decoded"],
            )

    return map_batches(docs.select("doc_id", "text"), encode, "doc_id long, token_ids binary, decoded string")
