"""Small tables that the tests build: invented texts, with odd rows among them."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size long, shard string"


def documents(spark, n=60, seed=1):
    """Documents of four sources, with copies, NULLs, empty, long and oddly spaced texts,
    and with columns whose names the operators use themselves."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdeéöß", k=rng.randint(1, 9))) for _ in range(300)]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(1, 80))) for _ in range(n)]
    texts += [None, "", "   ", "\n\n", "x", "A  b\tc \n d ", "日本語のテキスト。", "<|endoftext|> a <s> b", " 　 z\x1c\x85", "a" * 3000]
    texts += [texts[0]] * 5 + [texts[1] + " end", " ".join(vocabulary * 20), "🙂 it's 1234 don't\r\n### %%%"]
    rows = [
        (i, text, None if i % 7 == 0 else "en", [None, "b", "a", "é"][i % 4], None, i, "s") for i, text in enumerate(texts)
    ]
    return spark.createDataFrame(rows, SCHEMA)


def empty(spark):
    return spark.createDataFrame([], SCHEMA)
