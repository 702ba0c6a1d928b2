"""Pre-tokenization: split text into separately encoded pieces, exactly matching tiktoken's boundaries."""

import re
from collections.abc import Callable

import regex

# Letters and numbers added after Unicode 16. The ``regex`` module recognizes them, but tiktoken's older Unicode tables
# classify them as neither.
_NEW_UNICODE_RANGES = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959
    10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3
    16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6
    1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4
    1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
_NEW_UNICODE_PATTERN = re.compile(
    "["
    + re.sub(r"\s*(\w+)\s*", lambda match: chr(int(match[1], 16)), _NEW_UNICODE_RANGES)
    + "]"
)
_HIGH_CODEPOINT_PATTERN = re.compile("[^\0-\u0557]")
# A Unicode noncharacter, which will never be assigned.
_UNASSIGNED_CHAR = "\uffff"


def build_splitter(pattern: str) -> Callable[[str], list[str]]:
    """Build a function that returns all matches of the split pattern in a text."""
    compiled = regex.compile(pattern)

    def split(text: str) -> list[str]:
        if (
            text.isascii()
            or not _HIGH_CODEPOINT_PATTERN.search(text)
            or not _NEW_UNICODE_PATTERN.search(text)
        ):
            return compiled.findall(text, concurrent=False)
        return [
            text[slice(*match.span())]
            for match in compiled.finditer(
                _NEW_UNICODE_PATTERN.sub(_UNASSIGNED_CHAR, text)
            )
        ]

    return split
