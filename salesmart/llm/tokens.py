"""Token ids and token counts that call the tokenizer once per distinct word.

Natural text repeats its words, so both classes keep what the tokenizer library returned
for each word and assemble whole texts from that. They only cut a text where no token can
reach across, which makes the result equal to that for the whole text.
Their memory is bounded: a full table of known words is dropped and filled anew.
"""

from __future__ import annotations

import re
from collections import Counter
from functools import lru_cache
from itertools import chain, filterfalse

import numpy as np

#: Known words kept by a worker; about 170 bytes each.
KNOWN_WORDS = 500_000


class WordEncoder:
    """Ids of whole texts under a BPE tokenizer file with word ends (`</w>`) that drops white space.

    The tokenizer lower-cases a text, splits it into runs of letters, digits and marks,
    and encodes each alone. Texts in Latin letters are split the same way here, so that
    "Then," and "then." share one encoding of "then". All other texts, and those that may
    hold a special token, are cut at blanks only and their words left to the library.
    """

    _LATIN = re.compile(r"[ \n\t!-~À-ÖØ-öø-ÿ]*")
    # Letters come first, as most units are words.
    _UNITS = re.compile(r"[a-zß-öø-ÿ]+|'(?:s|t|re|ve|m|ll|d)|[0-9]|[!-/:-@\[-`{-~]+")
    _LETTERS = re.compile(r"[a-zß-öø-ÿ]+")
    _JOINED = 200

    def __init__(self, path: str, known_words: int = KNOWN_WORDS) -> None:
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        vocabulary = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[[i for piece, i in vocabulary.items() if piece.endswith("</w>")]] = True
        self._limit = known_words
        self._known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        split = [self._split(text) for text in texts]
        new = set(filterfalse(self._known.__contains__, chain.from_iterable(split)))
        if len(self._known) + len(new) > self._limit:
            self._known.clear()
            new = set().union(*split)
        self._learn(new)
        known = self._known.__getitem__
        return [b"".join(map(known, words)) for words in split]

    def _split(self, text: str) -> list[str]:
        if self._LATIN.fullmatch(text) and "<|" not in text:
            return self._UNITS.findall(text.lower())
        return text.replace("\n", " ").split(" ")

    def _learn(self, words: set[str]) -> None:
        letters = [word for word in words if self._LETTERS.fullmatch(word)]
        for at in range(0, len(letters), self._JOINED):
            some = letters[at : at + self._JOINED]
            self._known.update(zip(some, self._joined(some), strict=True))
        for word in words.difference(letters):
            self._known[word] = self._ids(word)

    def _joined(self, words: list[str]) -> list[bytes]:
        """Encode words of letters as one text and cut it behind each word's last token."""
        ids = np.array(self._tokenizer.encode(" ".join(words), add_special_tokens=False).ids, "<u4")
        ends = np.flatnonzero(self._ends_word[ids]) + 1
        if len(ends) != len(words):
            return [self._ids(word) for word in words]
        joined, cuts = ids.tobytes(), (4 * ends).tolist()
        return [joined[a:b] for a, b in zip([0, *cuts], cuts, strict=False)]

    def _ids(self, text: str) -> bytes:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


class PieceCounter:
    """Token counts of whole texts under a sentencepiece model.

    A text is cut before each run of blanks and at each line feed. The constructor checks
    that no piece of the model reaches across such a cut and that the model leaves the
    text as it is but for writing blanks as "▁"; otherwise it raises ValueError.
    """

    _UNITS = re.compile(r"\n[^ \n]*| +[^ \n]*")

    def __init__(self, path: str, known_words: int = KNOWN_WORDS) -> None:
        import sentencepiece

        self._model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = (self._model.id_to_piece(i) for i in range(self._model.get_piece_size()))
        if any(re.search(r"[^▁]▁|.\n|\n.", piece, re.DOTALL) for piece in pieces):
            raise ValueError(f"{path} has pieces that reach across words")
        if self._model.normalize("Ａ  b \n") != "▁Ａ▁▁b▁\n":
            raise ValueError(f"{path} changes texts before it cuts them")
        self._limit = known_words
        self._known: dict[str, int] = {}

    def count(self, texts: list[str]) -> list[int]:
        """Each text's number of tokens: its words' frequencies times the words' token counts."""
        units = self._UNITS.findall
        frequencies = [Counter(units(" " + text.replace("▁", " "))) if text else Counter() for text in texts]
        words = set().union(*frequencies)
        new = words.difference(self._known)
        if len(self._known) + len(new) > self._limit:
            self._known.clear()
            new = words
        self._learn(list(new))
        known = self._known
        return [sum(known[word] * times for word, times in words.items()) for words in frequencies]

    def _learn(self, words: list[str]) -> None:
        # The model puts a blank before whatever it is given: a word's own first blank is
        # left out for that, and before a line feed the added blank is a token too many.
        given = [word if word[0] == "\n" else word[1:] for word in words]
        for word, ids in zip(words, self._model.encode(given, num_threads=1), strict=True):
            self._known[word] = 1 if word == " " else len(ids) - (word[0] == "\n")


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """The worker process's encoder for this file; its known words serve all tasks."""
    return WordEncoder(path)


@lru_cache(maxsize=2)
def piece_counter(path: str) -> PieceCounter:
    """The worker process's counter for this file."""
    return PieceCounter(path)
