"""Token counts by a tokenizer that is compiled into a finite-state transducer.

The transducer reads a word byte by byte; the last byte of a word is a symbol of its own. Every
transition carries the number of tokens that the byte adds to the word (zero or less when it
completes a merge). A state knows how the end of the word read so far may still merge: the
longest tail that begins some token, and for each place in it the token that ends there and the
tokens since. States and transitions are compiled when a text first needs them.

Every word starts and ends in the start state, so the state map of a piece of text cut between
words is one number, its tokens, and maps are composed along a batch by a prefix sum.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillscope.llm.textarrays import LongTable, slices, text_bytes
from tillscope.llm.token_files import SPECIAL, load_tokenizer, words_of

START = 0
_FINAL = 256
#: States kept before the transducer starts afresh: about 160 MB. Fewer cost time for compiling again.
MOST_STATES = 1 << 18


def byte_alphabet() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies: printable Latin-1
    characters stand for themselves, the other bytes for the characters from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Transducer:
    """Counts the BPE tokens of words. ``content`` is the tokenizer's JSON file."""

    def __init__(self, content: str):
        model = json.loads(content)["model"]
        alphabet, suffix = byte_alphabet(), model["end_of_word_suffix"]

        def symbols(token: str) -> tuple[int, ...]:
            final = token.endswith(suffix)
            own = [alphabet[c] for c in (token[: -len(suffix)] if final else token)]
            return tuple(own[:-1] + [own[-1] + _FINAL * final])

        self.ranks = {}
        self.tokens = {(b,) for b in range(2 * _FINAL)}
        for rank, merge in enumerate(model["merges"]):
            left, right = map(symbols, merge.split(" ") if isinstance(merge, str) else merge)
            self.ranks.setdefault((left, right), rank)
            self.tokens.add(left + right)
        self.beginnings = {t[:i] for t in self.tokens for i in range(1, len(t))}
        self.forget()

    def forget(self) -> None:
        """Drop all states and transitions; they are compiled again when words need them."""
        self.apart: dict[tuple, bool] = {}
        # A state lists the places of its tail from the last back: the token that ends there and
        # the tokens from there on. The first place of a word has no token.
        self.states = [((), ((None, 0),))]
        self.numbers = {self.states[0]: START}
        self.table = LongTable(-1)

    def _stay_apart(self, left: tuple, right: tuple) -> bool:
        """Whether merging ``left + right`` from its symbols ends in just these two tokens."""
        if (left, right) not in self.apart:
            parts = [(s,) for s in left + right]
            while True:
                ranked = [(self.ranks[pair], i) for i, pair in enumerate(zip(parts, parts[1:])) if pair in self.ranks]
                if not ranked:
                    break
                at = min(ranked)[1]
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
            self.apart[left, right] = parts == [left, right]
        return self.apart[left, right]

    def _compile(self, state: int, symbol: int) -> int:
        """The transition's value: next state and added tokens."""
        tail, places = self.states[state]
        text = tail + (symbol,)
        for size in range(min(len(text), len(places)), 0, -1):
            token, (before, since) = text[-size:], places[size - 1]
            if token in self.tokens and (before is None or self._stay_apart(before, token)):
                break
        added = 1 - since
        if symbol >= _FINAL:
            return START << 16 | added + 32768
        places = ((token, 0), *((t, n + added) for t, n in places))
        keep = next((k for k in range(len(text), 0, -1) if text[-k:] in self.beginnings), 0)
        following = (text[len(text) - keep :], places[: keep + 1])
        if following not in self.numbers:
            self.numbers[following] = len(self.states)
            self.states.append(following)
        return self.numbers[following] << 16 | added + 32768

    def count(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Tokens of every word; all words advance together by one byte a step."""
        if len(self.states) > MOST_STATES:
            self.forget()
        lengths = np.diff(offsets)
        order = np.argsort(-lengths, kind="stable")
        starts, lengths = offsets[:-1][order], lengths[order]
        state, tokens = np.full(len(order), START), np.zeros(len(order), dtype=np.int64)
        for step in range(int(lengths[0]) if len(lengths) else 0):
            live = int(np.searchsorted(-lengths, -step, side="left"))
            symbols = data[starts[:live] + step] + _FINAL * (lengths[:live] == step + 1)
            keys = state[:live] << 9 | symbols
            found = self.table.find(keys)
            if (found < 0).any():
                new = np.unique(keys[found < 0])
                self.table.insert(new, np.array([self._compile(k >> 9, k & 511) for k in new.tolist()]))
                found = self.table.find(keys)
            state[:live] = found >> 16
            tokens[:live] += (found & 65535) - 32768
        result = np.zeros(len(order), dtype=np.int64)
        result[order] = tokens
        return result


@lru_cache(maxsize=2)
def transducer(content: str) -> Transducer:
    """The compiled tokenizer, one per Python process; it grows with the texts it reads, up to a bound."""
    return Transducer(content)


def count_whole(texts: list[str], content: str) -> np.ndarray:
    """Tokens of texts that are not split into words yet.

    The tokenizer normalizes and splits them, and the transducer counts the words. Only texts
    with special strings are encoded by the tokenizer, as these are no words.
    """
    library, _ = load_tokenizer(content)
    totals = np.zeros(len(texts), dtype=np.int64)
    words, text_of = [], []
    for at, text in enumerate(texts):
        if any(special in text for special in SPECIAL):
            totals[at] = len(library.encode(text, add_special_tokens=False).ids)
            continue
        own = [word for word, _ in library.pre_tokenizer.pre_tokenize_str(library.normalizer.normalize_str(text))]
        words += own
        text_of.append(np.full(len(own), at))
    if words:
        # The split words are written in the byte alphabet, one character a byte.
        data = np.frombuffer("".join(words).translate(byte_alphabet_table()).encode("latin-1"), dtype=np.uint8)
        offsets = np.cumsum([0, *map(len, words)])
        np.add.at(totals, np.concatenate(text_of), transducer(content).count(data, offsets))
    return totals


@lru_cache(maxsize=1)
def byte_alphabet_table() -> dict[int, int]:
    """:func:`byte_alphabet` for ``str.translate``."""
    return {ord(c): b for c, b in byte_alphabet().items()}


def count_tokens(docs: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every whole text.

    ``tokenizer`` is the content of the tokenizer's JSON file. Null counts as an empty text. Texts
    that normalization may change are normalized and split by the tokenizers library before they
    are counted; those with the tokenizer's special strings are counted by it. Nothing is shuffled.
    """
    id_type = docs.select(doc_id).schema[0].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("words")
            words = lists.flatten().dictionary_encode()
            distinct = words.dictionary
            machine = transducer(tokenizer)
            by_word = np.concatenate(
                [np.zeros(0, dtype=np.int64), *(machine.count(*text_bytes(distinct[a:b])) for a, b in slices(distinct))]
            )
            sums = np.concatenate([[0], np.cumsum(by_word[words.indices.to_numpy(zero_copy_only=False)])])
            ends = np.cumsum(lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
            totals = np.diff(sums[ends], prepend=0)
            unsplit = np.flatnonzero(lists.is_null().to_numpy(zero_copy_only=False))
            texts = batch.column("whole").take(pa.array(unsplit))
            for a, b in slices(texts):
                totals[unsplit[a:b]] = count_whole(texts[a:b].to_pylist(), tokenizer)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_bytes"), pa.array(totals, pa.int64())],
                names=["doc_id", "n_bytes", "n_tokens"],
            )

    return docs.select(
        F.col(doc_id).alias("doc_id"),
        F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"),
        *words_of(F.col(text)),
    ).mapInArrow(count, f"doc_id {id_type}, n_bytes long, n_tokens long")
