"""Synthetic text generators and tokenization helpers for tests."""

import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = ["ka", "lo", "mi", "ren", "tus", "é", "ño", "vax", "qui", "the", "on", "語"]


def generate_words(seed, count, syllables=SYLLABLES):
    """Generate random words. Lists from different seeds share no long word sequences."""
    rng = random.Random(seed)
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def text(seed, count):
    return " ".join(generate_words(seed, count))


def replace_words(words, positions, prefix="x"):
    return [f"{prefix}{i}" if i in positions else word for i, word in enumerate(words)]


def build_edge_case_corpus():
    """Build a corpus of exact and near duplicates, shared passages, and null, empty, periodic and very long texts."""
    base_words = generate_words("base", 200)
    passage = text("passage", 80)
    texts = [
        " ".join(base_words),
        " ".join(base_words),
        "\t".join(word.replace("k", "K") for word in base_words),
        " ".join(replace_words(base_words, {50, 120})),
        f"{text(1, 90)} {passage} {text(2, 40)}",
        f"{passage}\n{text(3, 200)}",
        None,
        "",
        " \t\r\n\x0b\x0c",
        "one",
        "ONE",
        "two\xa0words here 😀",
        "12 34 ?!",
        "a" * 3000,
        "tick tock " * 300,
        f"{text(4, 30_000)} {passage}",
        "<|endoftext|> it's \x00 é",
    ]
    unique_texts = {-5: text(5, 60), 2**62: text(6, 150)} | {
        100 + n: text(n, 120) for n in range(7, 20)
    }
    return dict(enumerate(texts)) | unique_texts


def tokenizer_file(name="word_bpe_49k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_texts(texts, tokenizer_name="word_bpe_49k.json"):
    """Encode each full text directly with the tokenizer and append the end-of-text token ID."""
    tokenizer = Tokenizer.from_file(tokenizer_file(tokenizer_name))
    return {
        doc_id: [*tokenizer.encode(t, add_special_tokens=False).ids, 1]
        for doc_id, t in texts.items()
    }


def checksum(token_ids):
    return zlib.crc32(np.array(token_ids, "<u4").tobytes())
