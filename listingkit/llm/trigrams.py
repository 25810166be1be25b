"""Boolean trigram queries derived from regular expressions.

A text can only match a pattern if it holds the trigrams of the literal
strings that every match contains.  ``trigram_query`` finds them from the
pattern's parse tree.
"""

from __future__ import annotations

from re import _parser

#: Alternatives followed at once; beyond it a construct counts as unknown text.
WIDEST = 64


def trigram_query(pattern: str) -> list[frozenset[str]] | None:
    """Alternatives, each a set of lower-case trigrams that must all occur.

    None means that some match needs no trigram at all, so that every text
    has to be scanned.
    """
    found = _follow(_parser.parse(pattern), [(frozenset(), "")])
    options = {grams | _grams(run) for grams, run in found}
    if frozenset() in options:
        return None
    return sorted((o for o in options if not any(other < o for other in options)), key=sorted)


def _grams(run: str) -> frozenset[str]:
    return frozenset(run[i:i + 3] for i in range(len(run) - 2))


def _follow(parts, states: list) -> list:
    """Extend states, pairs of trigrams so far and the literal text just before."""
    for kind, value in parts:
        name = str(kind)
        options = None
        if name == "LITERAL":
            options = [(grams, run + chr(value).lower()) for grams, run in states]
        elif name == "SUBPATTERN":
            options = _follow(value[3], states)
        elif name == "BRANCH":
            options = [state for branch in value[1] for state in _follow(branch, states)]
        elif name == "MAX_REPEAT" and value[:2] == (0, 1):
            options = states + _follow(value[2], states)
        if options is None or len(set(options)) > WIDEST:
            options = [(grams | _grams(run), "") for grams, run in states]
        states = list(dict.fromkeys(options))
    return states
