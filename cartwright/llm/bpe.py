"""Byte-pair encoding and decoding by a token automaton compiled from the merge list.

The automaton reads tokens. Its states are the start and one state per token,
the state after reading that token, and an arc ``a -> b`` exists where ``b`` may
follow ``a`` in an encoded text. It grows by one gadget per merge, in order.
For the merge of ``u`` and ``v`` into ``w`` the gadget

1. takes the ``v`` arc from the state of ``u``, since that pair is now always merged;
2. adds a ``w`` arc to every state that still has a ``u`` arc;
3. gives the new state of ``w`` the arcs that the state of ``v`` had before.

Exactly one path spells a given word, and its labels are the word's tokens.
Written out, the table would have one cell per pair of tokens (2.5 billion for
50,000), so a cell is filled the first time a word asks for it, by following
the gadgets that made it from the latest back.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import sys
import unicodedata
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.llm.common import read_columns

#: White space as Unicode defines it, as ranges of a character class.
_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_CUT = re.compile(f" (?=[^{_SPACE}])")
_LINE_CUT = re.compile(f"\n(?=[^{_SPACE}])")
_INNER_SPACE = re.compile(f" (?:[{_SPACE}]|$)")
_FOREVER = 1 << 40
#: Bytes that each generation of a cache may take in a Python worker, about.
_REMEMBERED_BYTES = 48 << 20
#: What an entry takes besides its text and its tokens: the slot and the objects' heads.
_ENTRY_BYTES = 250
#: Marks for pieces met once, one byte each. Two pieces may share a mark; the second is then remembered at once.
_MET_PIECES = 1 << 22
#: Cells of the automaton that a Python worker remembers, about 100 bytes each. Texts of many rare words ask for 200,000.
_MOST_ARCS = 300_000
#: Endings of words up to so many bytes recur in many words. A worker remembers so many of them, about 200 bytes each.
_SHORT_ENDING, _MOST_SHORT_ENDINGS = 7, 150_000
#: Longer endings are remembered mainly within a word, so that none is encoded twice there.
_MOST_LONG_ENDINGS = 20_000
#: Longer words, in bytes, are encoded without remembering their endings.
_LONG_WORD = 64


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary file."""
    shown = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def _class(initial: str) -> str:
    """The code points whose Unicode category starts with ``initial``, as ranges."""
    codes = [c for c in range(sys.maxunicode + 1) if unicodedata.category(chr(c))[0] == initial]
    ends = [i for i in range(len(codes)) if i + 1 == len(codes) or codes[i + 1] != codes[i] + 1]
    starts = [0, *(i + 1 for i in ends[:-1])]
    return "".join(f"\\U{codes[a]:08x}-\\U{codes[b]:08x}" for a, b in zip(starts, ends))


def word_pattern() -> str:
    """Splits text into contractions, letters, digits, other signs (each with a space before) and white space."""
    letter, digit = _class("L"), _class("N")
    return (
        f"'s|'t|'re|'ve|'m|'ll|'d| ?[{letter}]+| ?[{digit}]+| ?[^{_SPACE}{letter}{digit}]+"
        f"|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+"
    )


#: Sizes to try for a token whose first four bytes start no longer one.
_SHORT = (3, 2, 1)


def _token_sizes(tokens: Iterable[bytes]) -> dict[bytes, tuple[int, ...]]:
    """For the first four bytes of tokens, the sizes a token that starts so can have, longest first."""
    sizes: dict[bytes, set[int]] = {}
    for text in tokens:
        if len(text) >= 4:
            sizes.setdefault(text[:4], set(_SHORT)).add(len(text))
    return {start: tuple(sorted(found, reverse=True)) for start, found in sizes.items()}


class _Arcs(dict):
    """Cells of the automaton's table, filled when first asked for."""

    def __init__(self, follows: Callable[[int, int], bool]):
        super().__init__()
        self.follows = follows

    def __missing__(self, pair: tuple[int, int]) -> bool:
        if len(self) >= _MOST_ARCS:
            self.clear()
        found = self[pair] = self.follows(*pair)
        return found


class _Endings(dict):
    """Token ids of endings of words, computed when first asked for."""

    def __init__(self, automaton: TokenAutomaton, most: int):
        super().__init__()
        self.automaton, self.most = automaton, most

    def __missing__(self, ending: bytes) -> tuple[int, ...]:
        ids = self.automaton.encode_word(ending)
        if len(self) >= self.most:
            self.clear()
        self[ending] = ids
        return ids


class _Chunks(dict):
    """Token ids of ``lead`` plus a piece of text, computed when first asked for.

    A piece is remembered from its second time on, so rare ones push nothing out.
    When full, the entries become the old generation; those asked for again return.
    """

    def __init__(self, automaton: TokenAutomaton, lead: str):
        super().__init__()
        self.automaton, self.lead = automaton, lead
        self.old: dict[str, tuple[int, ...]] = {}
        self.held = 0
        self.met = bytearray(_MET_PIECES)

    def __missing__(self, piece: str) -> tuple[int, ...]:
        ids = self.old.get(piece)
        if ids is None:
            encode_word, whole = self.automaton.encode_word, self.lead + piece
            if piece.isalpha():
                ids = encode_word(whole.encode())
            else:
                ids = tuple(chain.from_iterable([encode_word(w.encode()) for w in self.automaton.words.findall(whole)]))
            mark = hash(piece) % _MET_PIECES
            if not self.met[mark]:
                self.met[mark] = 1
                return ids
        if len(piece) <= 64:
            if self.held >= _REMEMBERED_BYTES:
                self.old = dict(self)
                self.clear()
                self.held = 0
                self.met = bytearray(_MET_PIECES)
            self.held += _ENTRY_BYTES + 4 * len(piece) + 8 * len(ids)
            self[piece] = ids
        return ids


class TokenAutomaton:
    """Encoder and decoder for one vocabulary; see the module's description."""

    def __init__(self, labels: dict[int, bytes], merges: list[tuple[int, int, int]], special: dict[str, int]):
        self.labels, self.merges, self.special = labels, merges, special
        self.pattern = word_pattern()
        self._start()

    def _start(self) -> None:
        self.born = {w: k for k, (_, _, w) in enumerate(self.merges)}
        if len(self.born) < len(self.merges):
            raise ValueError("two merges make the same token; the automaton needs one merge per token")
        self.gone = {(u, v): k for k, (u, v, _) in enumerate(self.merges)}
        marks = set(self.special.values())
        self.ids = {text: i for i, text in self.labels.items() if i not in marks}
        for k, (u, v, w) in enumerate(self.merges):
            if not (self.labels[u] in self.ids and self.labels[v] in self.ids and self.follows(u, v, k)):
                del self.ids[self.labels[w]]  # no text ever leads to this merge
        self.sizes = _token_sizes(self.ids)
        self.numerals = {i: str(i) for i in self.labels}
        self.words = re.compile(self.pattern)
        marked = sorted(self.special, key=len, reverse=True)
        self.marks = re.compile("(" + "|".join(map(re.escape, marked)) + ")") if marked else None
        self.arcs = _Arcs(self.follows)
        self.short, self.long = _Endings(self, _MOST_SHORT_ENDINGS), _Endings(self, _MOST_LONG_ENDINGS)
        self.first, self.later = _Chunks(self, ""), _Chunks(self, " ")

    def __getstate__(self) -> dict:
        return {k: self.__dict__[k] for k in ("labels", "merges", "special", "pattern")}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self._start()

    @classmethod
    def from_file(cls, path: str) -> TokenAutomaton:
        """Read a byte-level BPE vocabulary in the JSON format of the ``tokenizers`` library."""
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        letters, vocab = byte_alphabet(), spec["model"]["vocab"]
        special = {x["content"]: x["id"] for x in spec["added_tokens"]}
        labels = {i: bytes(letters[c] for c in text) for text, i in vocab.items() if text not in special}
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["model"]["merges"]]
        merges = [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs]
        return cls(labels | {i: text.encode() for text, i in special.items()}, merges, special)

    def follows(self, a: int, b: int, now: int = _FOREVER) -> bool:
        """Whether the state of ``a`` has a ``b`` arc just before gadget ``now``, by default after all."""
        while self.gone.get((a, b), _FOREVER) >= now:
            born_a, born_b = self.born.get(a, -1), self.born.get(b, -1)
            if born_a == born_b == -1:
                return True
            if born_b >= born_a:
                b, now = self.merges[born_b][0], born_b + 1
            else:
                a, now = self.merges[born_a][1], born_a
        return False

    def encode_word(self, word: bytes) -> tuple[int, ...]:
        """Labels of the one path that spells ``word``.

        Behind its first arc, a path is the one that spells the rest of the word
        alone. So the first token is the one with an arc to the rest's path, and
        endings that many words share are encoded once.
        """
        ids = self.ids
        whole = ids.get(word)
        if whole is not None:
            return (whole,)
        if len(word) > _LONG_WORD:
            return self._search(word)
        for size in self.sizes.get(word[:4], _SHORT):
            token = ids.get(word[:size])
            if token is not None:
                ending = word[size:]
                rest = self.short[ending] if len(ending) <= _SHORT_ENDING else self.long[ending]
                if self.arcs[token, rest[0]]:
                    return (token, *rest)
        raise ValueError(f"the vocabulary cannot spell {word!r}")

    def _search(self, word: bytes) -> tuple[int, ...]:
        """The path of a long word, from its start.

        Takes the longest arc first and steps back from a dead end, which is
        then never entered again, so the work is linear in the word's length.
        """
        n, ids, sizes, arcs = len(word), self.ids, self.sizes, self.arcs
        path: list[int] = []
        untried = []
        dead: set[int] = set()
        at, before = 0, -1
        choices = iter(sizes.get(word[:4], _SHORT))
        while at < n:
            for size in choices:
                end = at + size
                if end <= n and end not in dead:
                    token = ids.get(word[at:end])
                    if token is not None and (before < 0 or arcs[before, token]):
                        path.append(token)
                        untried.append((choices, at))
                        at, before = end, token
                        choices = iter(sizes.get(word[at : at + 4], _SHORT))
                        break
            else:
                dead.add(at)
                path.pop()
                before = path[-1] if path else -1
                choices, at = untried.pop()
        return tuple(path)

    def encode(self, text: str) -> list[int]:
        """Token ids of a whole text.

        A space before a visible sign always starts a new word, so the text is
        cut there first and each piece is looked up whole. A line break before
        a visible sign is always a word of its own.
        """
        out: list[int] = []
        for i, part in enumerate(self.marks.split(text) if self.marks else (text,)):
            if i % 2:
                out.append(self.special[part])
            elif part:
                for k, line in enumerate(_LINE_CUT.split(part)):
                    if k:
                        out.extend(self.encode_word(b"\n"))
                    pieces = _CUT.split(line) if _INNER_SPACE.search(line) else line.split(" ")
                    out.extend(self.first[pieces[0]])
                    out.extend(chain.from_iterable(map(self.later.__getitem__, pieces[1:])))
        return out

    def decode(self, ids: list[int]) -> str:
        """The text that the arcs' labels spell; bytes that are not UTF-8 become U+FFFD."""
        return b"".join(map(self.labels.__getitem__, ids)).decode("utf-8", errors="replace")


_TOKENS = "token_ids array<int>, decoded_text string"
_DIGESTS = "n_tokens long, ids_sha256 string, decoded_sha256 string"


def _token_columns(automaton: TokenAutomaton, texts: pa.Array) -> pa.StructArray:
    """Token ids and the texts read back from them."""
    rows, decoded = [], []
    for text in texts:
        ids = automaton.encode(text.as_py() or "")
        rows.append(np.array(ids, np.int32))
        decoded.append(automaton.decode(ids))
    ends = np.cumsum([0, *map(len, rows)], dtype=np.int32)
    values = np.concatenate(rows) if rows else np.empty(0, np.int32)
    ids_column = pa.ListArray.from_arrays(pa.array(ends), pa.array(values, pa.int32()))
    return pa.StructArray.from_arrays([ids_column, pa.array(decoded, pa.string())], ["token_ids", "decoded_text"])


def _digest_columns(automaton: TokenAutomaton, texts: pa.Array) -> pa.StructArray:
    """Number of tokens and digests; holds one text's tokens at a time."""
    counts, of_ids, of_texts = [], [], []
    for text in texts:
        ids = automaton.encode(text.as_py() or "")
        counts.append(len(ids))
        of_ids.append(hashlib.sha256(",".join(map(automaton.numerals.__getitem__, ids)).encode()).hexdigest())
        of_texts.append(hashlib.sha256(automaton.decode(ids).encode()).hexdigest())
    columns = [pa.array(counts, pa.int64()), pa.array(of_ids, pa.string()), pa.array(of_texts, pa.string())]
    return pa.StructArray.from_arrays(columns, ["n_tokens", "ids_sha256", "decoded_sha256"])


def tokenizer(
    spark: SparkSession, path: str, columns: Callable[[TokenAutomaton, pa.Array], pa.StructArray], kind: str
) -> Callable[[Column], Column]:
    """A column function text -> struct of type ``kind``, built from each batch of texts by ``columns``.

    The driver reads the vocabulary file; executors get the compiled automaton.
    A null text is read as the empty one.
    """
    shared = spark.sparkContext.broadcast(TokenAutomaton.from_file(path))

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield columns(shared.value, texts)

    return F.arrow_udf(encode, kind)


def default_vocabulary() -> str:
    """The 50,000-token byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _with(docs: DataFrame, made: Column, names: list[str]) -> DataFrame:
    """``docs`` with the fields of ``made``, which replace columns of the same names."""
    kept = [docs[f"`{c}`"] for c in docs.columns if c not in names]
    return docs.select(*kept, made.alias("__read")).select(*(f"`{c}`" for c in docs.columns if c not in names), "__read.*")


def with_tokens(docs: DataFrame, text: Column, vocabulary: str | None = None) -> DataFrame:
    """``docs`` with ``token_ids`` of ``text`` and ``decoded_text``, the text read back from them.

    Columns of these two names that ``docs`` has already are replaced.
    """
    read = tokenizer(docs.sparkSession, vocabulary or default_vocabulary(), _token_columns, _TOKENS)
    return _with(docs, read(text), ["token_ids", "decoded_text"])


def token_digests(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``): number of tokens, digest of the ids and of the decoded text.

    Tokens and decoded texts never leave the Python workers. Rows repeat as they
    do in ``docs``; an empty table gives an empty one.
    """
    read = tokenizer(docs.sparkSession, vocabulary or default_vocabulary(), _digest_columns, _DIGESTS)
    return docs.select("doc_id", read(F.col("text")).alias("read")).select("doc_id", "read.*")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of every whole text of ``documents``."""
    return token_digests(read_columns(spark, data_dir, "documents", "doc_id", "text"))
