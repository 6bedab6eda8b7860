"""Text templating that replaces numbers, names and units with typed slots."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from skyledger.llm.ragged import RaggedArray, find, mix64, run_start_mask
from skyledger.llm.texts import to_code_points, tokenize_alphanumeric

WORD, PRONOUN, NUMBER, NAME, UNIT = range(5)

# Gendered English pronouns, which can change when a name is substituted.
_PRONOUNS = "he she him her his hers himself herself"

# Separators allowed within a multi-part name.
_NAME_JOINERS = [ord(character) for character in " \u00a0-'’"]

# Spelled-out English numbers.
_NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
"""

# Units of length, mass, volume, time, money and proportion, each with its spellings. All may take a plural s.
_UNITS = """
    mm millimeter millimetre, cm centimeter centimetre, m meter metre, km kilometer kilometre, inch inches,
    ft foot feet, yard, mile, mph, mg, g gram, kg kilogram, ton tonne, oz ounce, lb pound,
    ml, l liter litre, cup, pint, quart, gallon, sec second, min minute, h hr hour, day, week, month, year,
    cent, dollar, euro, yen, rupee, percent, degree
"""

# English words that, like numbers, can precede a unit.
_UNIT_LEADING_WORDS = "many per"

# Common sentence-initial English words, which are not treated as names when capitalised.
_FUNCTION_WORDS = """
    a an the this that these those each every all some any no both i you it we they its our their
    there here how what when where which who whose why if then and but or so because after before while since
    in on at by for from of to with as is are was were do does did has have had can will would not
    find calculate compute solve determine suppose assume given let now later yesterday today
"""


class Tokens(NamedTuple):
    """The tokens of each text. ``starts`` and ``ends`` are code point offsets from the start of the block."""

    symbols: RaggedArray
    kinds: np.ndarray
    fillers: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


class Canonicaliser:
    """Tokenizes a block of texts into both plain word tokens and template tokens.

    A number starts with a digit or is spelled out. A known unit is recognised directly after a number, ``many``
    or ``per``, and all its spellings map to the same slot value. A name is any other capitalised word except a
    function word. Adjacent slots of the same type are merged, as in ``1,250.5`` or ``Mary Ann``, but punctuation
    or a newline separates two names, as in ``Question: Ann``. Gendered pronouns are also slots. Case and
    punctuation are otherwise ignored.
    """

    def __init__(self) -> None:
        units = [
            " ".join(f"{word} {word}s" for word in unit.split())
            for unit in _UNITS.split(",")
        ]
        lexicons = tokenize_alphanumeric(
            to_code_points([_FUNCTION_WORDS, _PRONOUNS, _NUMBER_WORDS, *units])
        ).hashes
        order = np.argsort(lexicons.values)
        self._listed = lexicons.values[order]
        self._lists = np.append(lexicons.owners()[order], -1)
        self._list_kinds = np.array([WORD, PRONOUN, NUMBER, *[UNIT] * len(units), -1])
        self._unit_leads = tokenize_alphanumeric(
            to_code_points([_UNIT_LEADING_WORDS])
        ).hashes.values

    def read(self, texts: RaggedArray) -> tuple[Tokens, Tokens]:
        words = tokenize_alphanumeric(texts)
        hashes, offsets = words.hashes
        plain_tokens = Tokens(
            words.hashes,
            np.zeros(len(hashes), np.uint8),
            hashes,
            words.starts,
            words.ends,
        )

        is_text_start = np.zeros(len(hashes) + 1, bool)
        is_text_start[offsets] = True
        first_chars = texts.values[words.starts].view("U1")
        lexicon_ids = self._lists[find(self._listed, hashes)]
        lexicon_kinds = self._list_kinds[lexicon_ids]
        kinds = np.zeros(len(hashes), np.uint8)
        kinds[np.strings.isupper(first_chars) & (lexicon_kinds != WORD)] = NAME
        kinds[lexicon_kinds == PRONOUN] = PRONOUN
        kinds[np.strings.isnumeric(first_chars) | (lexicon_kinds == NUMBER)] = NUMBER
        in_unit_context = (
            np.roll((kinds == NUMBER) | np.isin(hashes, self._unit_leads), 1)
            & ~is_text_start[:-1]
        )
        kinds[(lexicon_kinds == UNIT) & in_unit_context] = UNIT
        canonical_values = np.where(kinds == UNIT, lexicon_ids.view(np.uint64), hashes)

        is_slot_start = run_start_mask(kinds) | (kinds == WORD) | is_text_start[:-1]
        name_continuations = np.flatnonzero(~is_slot_start & (kinds == NAME))
        gap_starts = words.ends[name_continuations - 1]
        is_slot_start[name_continuations] = (
            words.starts[name_continuations] > gap_starts + 1
        ) | ~np.isin(texts.values[gap_starts], _NAME_JOINERS)

        first_indices = np.flatnonzero(is_slot_start)
        last_indices = np.append(first_indices, len(hashes))[1:] - 1
        kinds = kinds[first_indices]
        fillers = np.add.reduceat(canonical_values, first_indices)
        symbols = np.where(
            kinds == WORD, fillers, mix64(np.arange(UNIT + 1, dtype=np.uint64))[kinds]
        )
        template = RaggedArray(symbols, np.searchsorted(first_indices, offsets))
        return plain_tokens, Tokens(
            template,
            kinds,
            fillers,
            words.starts[first_indices],
            words.ends[last_indices],
        )
