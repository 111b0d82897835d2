"""Repetition rules, token counts and ids, and licence scans against plain versions on small rows."""

import collections
import hashlib
import os
import re

import pytest
import sentencepiece

from eventledger.llm import licences, pieces, repetition
from tests.llm.rows import by_id, frame, odd_texts, prose


def plain_repetition(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = collections.Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    inside = {k for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for k in range(i, i + 8)}
    lines, repeats = set(), 0
    for line in (text or "").split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            repeats += line in lines
            lines.add(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), repeats, len(inside)


def test_repetition_counts(spark):
    line = "the same line stands here again and again, number and all"
    texts = [*odd_texts(), "\n".join([line] * 9), "a# b* |c| <d>\n" * 3, prose(3, 50) + " " + prose(3, 50)]
    got = by_id(repetition.repetition_rules(frame(spark, texts)))
    for i, text in enumerate(texts):
        row = got[i]
        assert (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"], row["n_repeat_words"]) == plain_repetition(text)
        assert row["base_failed"] == (row["n_words"] < 20 or 100 * row["n_repeat_words"] > 30 * row["n_words"])
    assert got[7]["kept"] and not got[len(odd_texts())]["kept"] and got[7]["lang"] == "en"


def test_repetition_rules_reject_filler_and_keep_prose(spark):
    filler = " ".join(w for w in ("er", "scher", "der", "ist", "im", "die", "und") for _ in range(5))
    symbols = " ".join(w + "###" for w in prose(5, 60).split())
    quoting = prose(6, 100) + "\nAll rights reserved here.\n" + prose(7, 100) + "\nAll rights reserved here."
    got = by_id(repetition.repetition_rules(frame(spark, [filler, symbols, quoting])))
    assert [got[i]["kept"] for i in range(3)] == [False, False, True]


@pytest.fixture(scope="module")
def model():
    return pieces.model_bytes(pieces.model_path(os.environ["TOKENIZER_DIR"]))


PIECE_TEXTS = [" ", "\n", " \n", "▁a▁▁b", "a▁ b", "<s></s><unk><0x0A>", "🙂🙂 👨‍👩‍👧", "x" * 20 + " " * 40 + "y", "1234 56.7", "\r\n\r\n", "a\n\n b \n"]


def test_tokens_equal_the_library(spark, model):
    texts = odd_texts() + PIECE_TEXTS
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    counts = by_id(pieces.count_tokens(frame(spark, texts), model))
    encoded = by_id(pieces.encode_texts(frame(spark, texts), model))
    for i, text in enumerate(texts):
        ids = library.encode(text or "")
        assert (counts[i]["n_tokens"], counts[i]["n_bytes"], counts[i]["over_limit"]) == (len(ids), len((text or "").encode()), len(ids) > 4096)
        assert encoded[i]["token_ids"] == ids and encoded[i]["decoded"] == library.decode(ids)
        assert encoded[i]["ids_sha256"] == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()


def test_cache_forgets_but_stays_right():
    cache, made = pieces.Cache(4), []

    def lengths(keys):
        made.extend(keys)
        return [len(k) for k in keys]

    for _ in range(3):
        assert cache.get([b"a", b"bb", b"ccc", b"dddd", b"eeeee"], lengths) == [1, 2, 3, 4, 5]
    assert len(cache.young) + len(cache.old) <= 4


def test_licence_phrases_and_templates(spark):
    texts = [
        *odd_texts(),
        "Released under the MIT License, and again under THE mit-license!",
        "Licensed under CC BY-NC 4.0.",
        "Apache License, Version 2.0",
        "This work is licensed under the GNU General Public License, version 3.",
        "Some text first. " + licences.TEMPLATES[7][1] + " and more text.",
        licences.TEMPLATES[7][1].replace("source and binary", "binary"),
        "general public work under license gnu the is licensed version this 3",
    ]
    got = by_id(licences.scan_licences(frame(spark, texts)))
    for i, text in enumerate(texts):
        words, places, labels = licences._words(text or ""), [], set()
        for phrase, label in licences.PHRASES.items():
            wanted = phrase.split()
            hits = [k for k in range(len(words)) if words[k : k + len(wanted)] == wanted]
            places += hits
            labels |= {label} if hits else set()
        row = got[i]
        assert (row["n_words"], row["n_base"], row["first_word"], row["last_word"]) == (len(words), len(places), min(places, default=None), max(places, default=None))
        assert row["base_labels"] == ",".join(sorted(labels)) and labels <= set(row["labels"].split(",")) | {""}
    start = len(odd_texts())
    assert [got[start + k]["labels"] for k in range(3, 7)] == ["gpl", "bsd", "", ""]


def test_empty_tables(spark, model):
    none = frame(spark, [])
    for df in (repetition.repetition_rules(none), pieces.count_tokens(none, model), pieces.encode_texts(none, model), licences.scan_licences(none)):
        assert df.count() == 0
