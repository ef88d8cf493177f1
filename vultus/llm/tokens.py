"""Token ids and token counts of whole texts.

Tokenizers that drop white space encode every white-space separated word on
its own, so a text's tokens are its words' tokens in order.  Workers therefore
encode each distinct word once and keep the result, which makes repeated words
a dictionary lookup.  Whether a tokenizer works that way is probed when it is
loaded; any other one encodes whole texts.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Callable, Iterator
from unicodedata import is_normalized

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vultus.llm.text_batches import cut_at_space, text_slices
from vultus.session import ship_package

KEPT_BYTES = 96 << 20
ENTRY_BYTES = 170
PROBE = "Don't stop, it's 42 times <b>so</b> good!"
STOPS = "!\"#$%&()*+,-./:;=?@[\\]^_`{}~"
LATIN_END = "\u0250"

# Byte-level vocabularies write a byte as the character of its number, or from 256 on if that one is not printable.
_PRINTED = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_LETTERS = {b: 256 + i for i, b in enumerate(sorted(set(range(256)).difference(_PRINTED)))}


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class Words(dict[bytes, bytes]):
    """Packed ids of words, learnt when first asked for; words of ``older`` are taken over instead."""

    def __init__(self, learn: Callable[[bytes], bytes], older: dict[bytes, bytes]):
        super().__init__()
        self.learn, self.older, self.size = learn, older, 0

    def __missing__(self, word: bytes) -> bytes:
        ids = self.older.get(word)
        self[word] = ids = self.learn(word) if ids is None else ids
        self.size += ENTRY_BYTES + len(word) + len(ids)
        return ids


class Encoder:
    """Little-endian unsigned 32-bit token ids of texts, without any added begin or end tokens.

    Words are kept in two generations of about ``kept_bytes`` each.  When the newer
    one is full it becomes the older, and words that were not used since are forgotten.
    """

    def __init__(self, path: str, kept_bytes: int = KEPT_BYTES):
        self.kept_bytes = kept_bytes
        self.words = Words(self._learn, {})
        self.by_word = self.folds_case = self.parts_stops = self.by_letters = False
        if path.endswith(".model"):
            import sentencepiece

            model = sentencepiece.SentencePieceProcessor(model_file=path)
            self._encode = lambda texts: model.encode(texts, num_threads=1)
            return
        from tokenizers import Tokenizer

        model, bare = Tokenizer.from_file(path), Tokenizer.from_file(path)
        for each in (model, bare):
            each.no_truncation()
            each.no_padding()
        bare.normalizer = None
        self._encode = lambda texts: [e.ids for e in model.encode_batch_fast(texts, add_special_tokens=False)]
        self._encode_normal = lambda texts: [e.ids for e in bare.encode_batch_fast(texts, add_special_tokens=False)]
        self._pieces = bare.model.tokenize
        self._encode_letters = lambda word: [t.id for t in self._pieces(word.decode("latin-1").translate(BYTE_LETTERS))]
        whole, *alone = self._encode(["\n " + PROBE + " \t", *PROBE.split()])
        self.by_word = whole == sum(alone, [])
        self.folds_case = self.by_word and self._encode_normal([PROBE.lower()]) == [whole]
        self.parts_stops = self.by_word and self._encode(["so good,** 42."]) == self._encode(["so good ,** 42 ."])
        self.by_letters = self.folds_case and self._encode(["probing gr\u00f6\u00dfe"]) == [sum(map(self._encode_letters, ("probing".encode(), "gr\u00f6\u00dfe".encode())), [])]

    def _learn(self, word: bytes) -> bytes:
        """Ids of a new word, by the shortest way that gives those of the whole tokenizer."""
        if self.by_letters and word.isalpha() and word.islower():
            return array("I", [t.id for t in self._pieces(word.decode())]).tobytes()
        text = word.decode()
        stem = text.rstrip(STOPS) if self.parts_stops else ""
        if stem and stem != text and stem[-1] < LATIN_END and stem[-1].isalnum():  # a run of stops has tokens of its own
            return self.words[stem.encode()] + self.words[text[len(stem) :].encode()]
        normal = self.folds_case and text == text.lower() and "<" not in text
        if normal and self.by_letters and text.isalpha() and max(text) < LATIN_END:
            ids = self._encode_letters(word)
        elif normal and is_normalized("NFC", text):
            (ids,) = self._encode_normal([text])
        else:
            (ids,) = self._encode([text])
        return array("I", ids).tobytes()

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Packed ids of each text."""
        if not self.by_word:
            return [array("I", ids).tobytes() for ids in self._encode([t.decode() for t in texts])]
        if len(texts) == 1:
            return [b"".join(map(self._encode_words, cut_at_space(texts[0])))]
        return list(map(self._encode_words, texts))

    def _encode_words(self, text: bytes) -> bytes:
        if self.words.size > self.kept_bytes:
            self.words = Words(self._learn, dict(self.words))
        # Special tokens are matched before case is folded, so texts that may hold one keep theirs.
        words = (text.lower() if self.folds_case and b"<|" not in text else text).split()
        return b"".join(map(self.words.__getitem__, words))


_ENCODERS: dict[str, Encoder] = {}


def encoder(path: str) -> Encoder:
    """The worker's encoder for ``path``, loaded once per Python process."""
    if path not in _ENCODERS:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        _ENCODERS[path] = Encoder(path)
    return _ENCODERS[path]


def token_counts(docs: DataFrame, tokenizer: str, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key, n_bytes, n_tokens`` of every row of ``docs``.

    Rows are encoded in batches of about equal bytes and longer texts in parts
    cut at white space; only lengths leave the workers.  A null text counts as
    empty (0, 0), a null or repeated key is returned as it is, and other
    columns are not read.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = encoder(tokenizer)
        for batch in batches:
            n_bytes, n_tokens = [], []
            for _, texts in text_slices(batch, "text"):
                n_bytes += map(len, texts)
                n_tokens += [len(ids) // 4 for ids in model.encode(texts)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.array(n_bytes, pa.int64()), pa.array(n_tokens, pa.int64())],
                names=[key, "n_bytes", "n_tokens"],
            )

    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(count, f"`{key}` {kind}, n_bytes long, n_tokens long")
