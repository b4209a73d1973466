"""Synthetic PII in a variety of formats, plus hard negatives, for training data augmentation.

Labels derived from the strict patterns only cover standard formats. Inserting synthetic values into
the same texts teaches the tagger the non-standard ones.
"""

import string
from random import Random

from starhouse.llm.pii.patterns import KINDS

# Placeholders: "#" digit, "x" hex digit, "X" uppercase letter or digit, "~" word, "^" integer 0-255.
_PII_TEMPLATES = {
    "email": (
        "~@~.com",
        "~.~@~.org",
        "~_~##@~.~.net",
        "~.##@~#.~.com",
        "~ [at] ~ [dot] com",
        "~.~[at]~.org",
        "~(at)~(dot)net",
        "~.## (at) ~.com",
        "~ @ ~.com",
    ),
    "ip": (
        "^.^.^.^",
        "^[.]^[.]^[.]^",
        "2001:db8:xxxx:xxxx:xxxx:xxxx:xxxx:xxxx",
        "fe80::xxxx:xxxx:xxx:xxxx",
        "2001:xxx:xxxx::xxxx:xx",
    ),
    "card": (
        "4###############",
        "5### #### #### ####",
        "4###-####-####-####",
        "37## ###### #####",
        "4###.####.####.####",
    ),
    "phone": (
        "+# (###) ###-####",
        "+## ## #### ####",
        "+###########",
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "0## #### ####",
        "0# ## ## ## ##",
        "0###/#######",
    ),
}
_HARD_NEGATIVE_TEMPLATES = (
    "#",
    "##",
    "###",
    "#####",
    "19##",
    "20##",
    "19##-20##",
    "20##-0#-1#",
    "##/0#/20##",
    "#.#",
    "#.#.",
    "#.#.#",
    "v#.##.#",
    "#,###,###",
    "$###.##",
    "##%",
    "1#:##",
    "1#:##:##",
    "(19##)",
    "pp. ###-###",
    "ISBN 978-#-###-#####-#",
    "www.~.com",
    "https://~.org/~/####",
    "~.~",
    "~_~",
    "~=" + "x" * 18,
    '~ = "' + "x" * 40 + '"',
    "x" * 32,
    "X" * 20,
    "XX-XX #.#",
    "~!! ~!! ~!!",
    "~ | ~ | ~",
    "~%%% ~&&& ~*** ~$$$",
    "(~)",
    "[~]",
    "at ~",
    "~: ~",
    "~-~",
    "[##]",
    "@~",
)


def generate_synthetic_value(rng: Random, words: list[str]) -> tuple[str, int | None]:
    """Return (PII value, kind) or (hard negative, None). ``words`` fills the word placeholders."""
    kind = rng.randrange(len(KINDS)) if rng.random() < 0.55 else None
    substitutions = {
        "#": string.digits,
        "x": string.hexdigits[:16],
        "~": words,
        "^": range(256),
    }
    substitutions["X"] = string.ascii_uppercase + string.digits
    template = rng.choice(
        _HARD_NEGATIVE_TEMPLATES if kind is None else _PII_TEMPLATES[KINDS[kind]]
    )
    return (
        "".join(str(rng.choice(substitutions.get(char, char))) for char in template),
        kind,
    )
