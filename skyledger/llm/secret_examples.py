"""Synthetic labelled findings for pretraining the secret model, generated from well-known formats. None are real."""

import base64
import random
import uuid
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

_BASE62 = ascii_letters + digits
# (prefix, alphabet, length) of common credential formats.
_CREDENTIAL_FORMATS = (
    ("ghp_", _BASE62, 36),
    ("glpat-", _BASE62 + "_-", 20),
    ("npm_", _BASE62, 36),
    ("sk_live_", _BASE62, 24),
    ("sk-", _BASE62, 48),
    ("xoxb-", _BASE62 + "--", 45),
    ("AIza", _BASE62 + "_-", 35),
    ("ASIA", ascii_uppercase + "234567", 16),
    ("eyJ", _BASE62 + "_-.", 90),
    ("", _BASE62, 32),
    ("", _BASE62 + "+/", 40),
    ("", digits + "ABCDEF", 32),
)
_SECRET_KEY_NAMES = "pwd pass db_pass passphrase auth Authorization credentials access_key privateKey secret_key".split()
_BENIGN_KEY_NAMES = "author keyword sort_key primary_key passenger tokenizer token_type keyboard passage key".split()
_PLACEHOLDERS = "changeme xxxxxxxx ******** undefined required $DB_PASS os.environ your_key_here config.value".split()
_ASSIGNMENTS = (("=", ""), (": ", ""), (' = "', '"'), ("='", "'"), ('": "', '",'))
_PASSWORD_NAMES = "pwd pass db_pass passphrase".split()
# Common source code words and abbreviations, used to build benign identifiers.
_CODE_WORDS = """
    abstract add address argument array async base block buffer build cache call check class client close code config
    connection constants context convert count create current data decode default description directory encode end error
    event exception exit extra factory field file filter flag format found frame from function get handler header help
    index info init input instance integer invalid item length level list load local lock manager map max message method
    module name network node not number object offset open option output parser path port process protocol queue range
    read request response result server session set single size socket source start state status stream strict string
    support system table test thread time type unknown update value verify version wait warning window with write
""".split()
_ABBREVIATIONS = """
    api base64 cp1252 crc32 dns float64 h264 html5 http2 id int32 io ipv4 ipv6 iso8601 json md5 oauth2 os pkcs7 rfc3339
    sha256 sql ssl tcp tls uint8 url utf8 utf16 v2 win32 x509 x86 xml
""".split()
_CODE_CONTEXTS = (
    ("\n    ", " ="),
    (" = ", "\n"),
    ("class ", "("),
    ("(", ")"),
    (" '", "',"),
    ('="', '"'),
    (" _", ":"),
)


def generate_synthetic_findings(
    n_findings: int, seed: int
) -> list[tuple[str, str, str, bool]]:
    """Generate (left context, value, right context, is_secret) tuples, half of which are secrets."""
    rng = random.Random(seed)
    findings = []
    for i in range(n_findings):
        is_secret = i % 2 == 0
        prefix, value, suffix = (
            _random_secret if is_secret else _random_hard_negative
        )(rng)
        before = f"{_random_prose(rng)} "[: rng.choice([0, 99, 99, 99])]
        after = f" {_random_prose(rng)}"[: rng.choice([0, 99, 99])]
        findings.append((before + prefix, value, suffix + after, is_secret))
    return findings


def _random_string(rng: random.Random, alphabet: str, length: int) -> str:
    return "".join(rng.choices(alphabet, k=length))


def _random_word(rng: random.Random) -> str:
    consonants = "bcddfghhkllmnnnprrssstttvwy"
    syllables = range(rng.randint(1, 4))
    return "".join(
        _random_string(rng, consonants, rng.randint(1, 2)) + rng.choice("aeeiou")
        for _ in syllables
    )


def _random_prose(rng: random.Random) -> str:
    suffixes = ["", "", "", "", "", "", ",", ".", ".\n", "!!", " |", "###", " 12"]
    words = rng.choice(
        [
            [_random_word(rng)[rng.randint(0, 1) :] for _ in range(5)],
            rng.choices(_CODE_WORDS, k=5),
        ]
    )
    prose = " ".join(word + rng.choice(suffixes) for word in words)
    return rng.choices([prose, prose.capitalize(), prose.upper()], [7, 2, 1])[0]


def _wrap_in_assignment(
    rng: random.Random, key_names: list[str], value: str
) -> tuple[str, str, str]:
    key, (separator, suffix) = rng.choice(key_names), rng.choice(_ASSIGNMENTS)
    return rng.choice([key, key, key.upper()]) + separator, value, suffix


def _wrap_in_code(rng: random.Random, value: str) -> tuple[str, str, str]:
    prefix, suffix = rng.choice(_CODE_CONTEXTS)
    return prefix, value, suffix


def _random_identifier(rng: random.Random, n_words: int) -> str:
    words = [
        rng.choice(rng.choice([_CODE_WORDS, _CODE_WORDS, _ABBREVIATIONS]))
        for _ in range(n_words)
    ]
    capitalized = "".join(
        word.upper() if word in _ABBREVIATIONS else word.capitalize()
        for word in words[1:]
    )
    snake = "_".join(words)
    return rng.choice(
        [
            snake,
            snake.upper(),
            *(case(words[0]) + capitalized for case in (str, str.title, str.upper)),
        ]
    )


def _random_code_name(rng: random.Random) -> str:
    name_parts = [
        _random_identifier(rng, rng.randint(1, 3)) for _ in range(rng.randint(2, 3))
    ]
    language = _random_string(rng, ascii_lowercase, 2)
    country = _random_string(rng, ascii_uppercase, 2)
    charset = rng.choice(["ISO8859-", "ISO8859", "CP12", "GB23", "UTF-"]) + str(
        rng.randint(1, 16)
    )
    variants = [
        _random_identifier(rng, rng.randint(2, 5)),
        rng.choice("../").join(name_parts),
        f"{language}_{country}.{rng.choice([charset, charset.lower()])}",
        "0x"
        + _random_string(
            rng,
            rng.choice(["0F", digits + "ABCDEF", digits + "abcdef"]),
            rng.choice([12, 16]),
        ),
        "".join(
            rng.sample(
                [
                    digits,
                    *rng.sample([ascii_lowercase, ascii_uppercase, "ABCDEF", ""], 2),
                ],
                3,
            )
        ),
    ]
    return rng.choices(variants, [9, 6, 1, 1, 1])[0]


def _random_secret(rng: random.Random) -> tuple[str, str, str]:
    prefix, alphabet, length = rng.choice(_CREDENTIAL_FORMATS)
    credential = prefix + _random_string(rng, alphabet, length)
    memorable = (
        _random_word(rng).capitalize()
        + _random_word(rng)
        + _random_string(rng, digits, rng.randint(2, 4))
        + rng.choice("!#$@x")
    )
    generated = _random_string(
        rng,
        rng.choice([_BASE62 + "!#$%&*", ascii_lowercase + digits]),
        rng.randint(8, 24),
    )
    password = rng.choice([memorable, generated, generated])
    variants = [
        ("", credential, ""),
        _wrap_in_assignment(rng, [_random_word(rng)], credential),
        _wrap_in_assignment(rng, _SECRET_KEY_NAMES, credential),
        _wrap_in_assignment(rng, _SECRET_KEY_NAMES, password),
        ("Authorization: Bearer ", credential, ""),
        (
            f"{rng.choice(['https', 'postgres', 'redis'])}://{_random_word(rng)}:",
            password,
            f"@{_random_word(rng)}.example/",
        ),
        _wrap_in_code(rng, credential),
        _wrap_in_assignment(
            rng,
            _PASSWORD_NAMES,
            _random_word(rng) + rng.choice(_CODE_WORDS) + _random_word(rng),
        ),
    ]
    return rng.choices(variants, [4, 1, 2, 4, 1, 1, 3, 1])[0]


def _random_hard_negative(rng: random.Random) -> tuple[str, str, str]:
    word1 = _random_word(rng)
    word2 = _random_word(rng)
    word3 = _random_word(rng)
    number = _random_string(rng, digits, rng.randint(1, 4))
    small_int = rng.randint(1, 12)
    date = f"{rng.randint(1990, 2030)}-{small_int:02}-{rng.randint(1, 28):02}"
    tld = rng.choice(["com", "org", "net", "io", "de"])
    variants = [
        ("", f"{word1}{word2}{rng.choice(['.', '_', ''])}{number}", f"@{word3}.{tld}"),
        (
            f"{word1}.{number}@",
            f"{rng.choice([word2, 'mail', 'smtp'])}{small_int}.{word3}{word1}.{tld}",
            "",
        ),
        ("https://", f"{word1}.{tld}/{word2}/{number}/{word3}-{word1}.html", ""),
        ("", str(uuid.UUID(int=rng.getrandbits(128), version=4)), ""),
        ("", f"{date}T{small_int:02}", ":00:00Z"),
        (
            "",
            f"{word1}-{word2}-{small_int}.{number}.{rng.randint(0, 9)}{rng.choice(['', '-rc1', '.tar.gz', '.jar'])}",
            "",
        ),
        (
            "",
            f"{rng.choice([word1, 'IMG', 'report'])}_{date.replace('-', '')}_{number}.{word2[:3]}",
            "",
        ),
        (
            "",
            f"{word1}{word2.capitalize()}{word3.capitalize()}{rng.choice([number, 'ById', 'V2'])}",
            "",
        ),
        (
            "",
            rng.choice([str.upper, str.lower])(f"{word1}_{word2}_{word3}_{number}"),
            "",
        ),
        (
            "",
            rng.choice([str.upper, str.lower, str.capitalize])(
                f"{word1}{word2}{word3}{number}"
            ),
            "",
        ),
        (
            "",
            f"{_random_string(rng, ascii_uppercase, 3)}-{number}-{_random_string(rng, digits, 8)}",
            "",
        ),
        (
            "data:image/png;base64,",
            base64.b64encode(
                b"\x89PNG\r\n\x1a\n\0\0\0\rIHDR" + rng.randbytes(8)
            ).decode(),
            "",
        ),
        _wrap_in_assignment(rng, _SECRET_KEY_NAMES, rng.choice(_PLACEHOLDERS)),
        _wrap_in_assignment(
            rng,
            _BENIGN_KEY_NAMES,
            rng.choice(
                [word1 + word2, f"{word1}_{word2}", (word1 + word2).capitalize(), date]
            ),
        ),
        _wrap_in_assignment(
            rng,
            _SECRET_KEY_NAMES + _BENIGN_KEY_NAMES,
            f"{rng.choice(_CODE_WORDS)}.{_random_identifier(rng, 2)}",
        ),
        _wrap_in_code(rng, _random_code_name(rng)),
    ]
    return rng.choices(variants, [2, 2, 2, 2, 1, 1, 1, 2, 1, 1, 1, 1, 3, 4, 2, 20])[0]
