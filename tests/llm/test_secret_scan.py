"""Known forms of secrets are found where plain patterns find them; random strings are told apart.

All credentials here are made up for the tests.
"""

from __future__ import annotations

import math
import random
import re
import string
from collections import Counter

from creditloom.llm.secret_scan import find_secrets, mask_secrets, randomness
from tests.llm.corpora import ODD, frame, prose

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                    r"([A-Za-z0-9+/_.=-]+)", re.IGNORECASE | re.ASCII)


def plain(text: str | None) -> list[tuple]:
    text = text or ""
    spans = [(m.start(), 0, "assign", m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    spans += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text)
              if len(m[0]) >= 16]
    spans += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text)
              if len(m[0]) >= 32]
    return [(kind, start, end) for start, _, kind, end in sorted(spans)]


def test_known_forms(spark):
    rng = random.Random(8)

    def secret():
        hexes = "".join(rng.choices("0123456789abcdef", k=rng.randrange(25, 45)))
        key = "AKIA" + "".join(rng.choices(string.ascii_uppercase + string.digits, k=14))
        return rng.choice([f'Token = "{hexes}"', hexes, key, "password: short", "api_key='12345678'",
                           "token=token:abcdefghij", "SECRET=é", "ſecret=abcdefghij", f"é🙂{key}"])

    texts = [(i, " ".join(rng.choice([prose(rng.randrange(99), 4), secret()])
                          for _ in range(rng.randrange(12)))) for i in range(150)]
    texts += [(300, "x" + "token=12345678 " * 50), *ODD]
    rows = find_secrets(frame(spark, texts)).collect()
    found = sorted((str(r.doc_id), [tuple(s) for s in r.spans if s.kind != "random"]) for r in rows)
    assert found == sorted((str(i), plain(t)) for i, t in texts)


def test_random_strings_are_told_from_text(spark):
    rng = random.Random(9)
    letters = string.ascii_letters + string.digits + "+/"
    keys = {i: "".join(rng.choices(letters, k=rng.choice([24, 40, 64]))) + "7a" for i in range(100)}
    names = {i: f"{prose(i, 3).replace(' ', '_')}_configuration_value_{i}" for i in range(100, 200)}
    rows = find_secrets(frame(spark, {i: f"set {s} here" for i, s in (keys | names).items()})).collect()
    reported = {r.doc_id: [tuple(s) for s in r.spans] for r in rows}
    right = sum(reported[i] == [("random", 4, 4 + len(k))] for i, k in keys.items())
    wrong = sum(bool(reported[i]) for i in names)
    assert right >= 95 and wrong <= 5


def test_keys_behind_names_and_paths(spark):
    rng = random.Random(10)
    letters = string.ascii_letters + string.digits
    forms = [("AWS_SECRET_ACCESS_KEY=", letters + "+/", 40), ("services/hooks/incoming/", letters, 24),
             ("session_signature=", "0123456789abcdef", 24), ("", string.ascii_letters, 24)]
    keys = {i: (forms[i % 4][0], "".join(rng.choices(forms[i % 4][1], k=forms[i % 4][2])))
            for i in range(200)}
    texts = {i: f"set {name}{key} here" for i, (name, key) in keys.items()}
    texts |= {i: f"set {prose(i, 12).replace(' ', rng.choice('_/-'))} here" for i in range(200, 3000)}
    texts |= {3000: "a" + "=" * 30, 3001: "-" * 30, 3002: "=" * 30}
    masked = {r.doc_id: r.text for r in mask_secrets(frame(spark, texts)).collect()}
    for form in range(4):
        hidden = [key not in masked[i] for i, (_, key) in keys.items() if i % 4 == form]
        assert sum(hidden) >= 45, (forms[form], sum(hidden))
    assert sum(masked[i] != texts[i] for i in range(200, 3000)) <= 28


def plain_tests(text: str) -> tuple[float, float]:
    """How likely random symbols are to stray as far as these, and how much these are like text."""
    text = text.rstrip("=").translate(str.maketrans("-_", "+/"))
    alphabet = string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/"
    if re.fullmatch("[0-9a-f]+|[0-9A-F]+", text):
        alphabet, text = "0123456789abcdef", text.lower()
    elif re.fullmatch("[A-Z2-7]+", text):
        alphabet = string.ascii_uppercase + "234567"
    elif text.isalpha():
        alphabet = string.ascii_uppercase + string.ascii_lowercase

    def case(c):
        return "digit" if not c.isalpha() else "upper" if c.isupper() else "lower"

    def sound(c):
        return "vowel" if c in "aeiouAEIOU" else case(c)

    size, n = len(alphabet), len(text)
    seen = Counter(map(sound, text))
    distance = sum((seen[k] - n * m / size) ** 2 / (n * m / size)
                   for k, m in Counter(map(sound, alphabet)).items())
    shares = [m / size for m in Counter(map(case, alphabet)).values()]
    same, thrice = sum(p ** 2 for p in shares), sum(p ** 3 for p in shares)
    changes = sum(case(a) != case(b) for a, b in zip(text, text[1:]))
    distance += (changes - (n - 1) * (1 - same)) ** 2 / (
        (n - 1) * same * (1 - same) + 2 * (n - 2) * (thrice - same ** 2))
    values = [alphabet.index(c) - (size - 1) / 2 for c in text]
    for lag in (1, 2):
        product = sum(a * b for a, b in zip(values, values[lag:]))
        distance += (product / ((size ** 2 - 1) / 12)) ** 2 / (n - lag)
    p = math.exp(-distance / 2) * (1 + distance / 2 + distance ** 2 / 8)
    if size == 16:
        return p, 0.0

    def excess(test):
        share = sum(map(test, alphabet)) / size
        return (sum(map(test, text)) - n * share) / math.sqrt(n * share * (1 - share))

    signs = [excess(lambda c: c in "aeiouAEIOU")]
    if size != 52:
        signs.append(-excess(lambda c: not c.isalpha()))
    if size > 32:
        runs = (changes - (n - 1) * (1 - same)) / math.sqrt(
            (n - 1) * same * (1 - same) + 2 * (n - 2) * (thrice - same ** 2))
        signs += [-excess(str.isupper), -runs]
    return p, sum(signs) / math.sqrt(len(signs))


def test_statistics_as_reckoned_plainly(spark):
    rng = random.Random(12)
    values = ["".join(rng.choices(symbols, k=rng.randint(20, 60))) for _ in range(40) for symbols in (
        string.ascii_letters + string.digits + "-_", "0123456789abcdef", "ABCDEF0123456789",
        string.ascii_uppercase + "234567", "aeiou", "Zz")]
    strings = spark.createDataFrame([(i, 3, 0, 1, v) for i, v in enumerate(values)],
                                    "row long, kind int, start long, end long, value string")
    for r in randomness(strings).collect():
        p, likeness = plain_tests(values[r.row])
        assert math.isclose(r.p, p, rel_tol=1e-6, abs_tol=1e-30)
        assert math.isclose(r.likeness, likeness, rel_tol=1e-6, abs_tol=1e-9), values[r.row]


def test_class_names_and_url_paths_are_left_alone(spark):
    rng = random.Random(13)
    words = """abstract adapter application array async base buffer builder cache channel client codec
        collection command config connection context controller decoder default delegate descriptor
        encoder entry event exception executor factory filter function handler http index input
        interceptor internal iterator key layout listener loader local manager mapper message meta
        method model node object operation output parser policy pool proxy query queue reader record
        registry remote request resolver resource result runtime schema security serializer server
        service session state storage strategy stream task template thread token type utility validator
        value view visitor worker wrapper writer xml""".split()
    texts = {}
    for i in range(3000):
        name = "".join(word.capitalize() for word in rng.sample(words, 4))
        path = "/".join(rng.sample(words, 4)) + f"/{rng.randint(1, 9999)}"
        texts[i] = f"see {name if i % 2 else 'https://example.org/' + path} now"
    letters = string.ascii_letters + string.digits
    keys = {i: "".join(rng.choices(letters, k=32)) for i in range(3000, 3100)}
    rows = find_secrets(frame(spark, texts | {i: f"see {key} now" for i, key in keys.items()})).collect()
    found = {r.doc_id for r in rows if any(s.kind == "random" for s in r.spans)}
    assert sum(i in found for i in texts) <= 30
    assert sum(i in found for i in keys) >= 90


def test_masking(spark):
    key = "0123456789abcdef" * 2
    docs = frame(spark, [(1, f'a token = "{key}" b'), (2, "nothing"), (3, None),
                         (4, f"{key} and password=12345678"), (4, f"{key} and password=12345678")]
                 ).selectExpr("*", "1 as spans", "2 as version")
    masked = mask_secrets(docs)
    assert masked.columns == docs.columns
    assert sorted((r.doc_id, r.text or "") for r in masked.collect()) == [
        (1, 'a [secret]" b'), (2, "nothing"), (3, ""), (4, "[secret] and [secret]"),
        (4, "[secret] and [secret]")]


def test_no_documents(spark):
    assert find_secrets(frame(spark, [])).count() == 0
