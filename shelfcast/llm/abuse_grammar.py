"""A pattern grammar for abusive clauses, built as a cascade of finite-state transducers over word classes.

The reported-speech and negation transducers relabel insults and threats in their scope. The insult, threat and
target transducers then track matches in their state and emit the weights on the arc that ends the clause. The
last transducer flags repeated insults in a text, which are rarely accidental.
"""

from __future__ import annotations

from functools import partial

from shelfcast.llm.transducers import Arc, Transducer, compose, build_transition_table

WORD_CLASSES = (
    "other",
    "insult",
    "threat",
    "target",
    "negation",
    "report",
    "quote",
    "comma",
    "stop",
    "line_end",
)
OTHER, INSULT, THREAT, TARGET, NEGATION, REPORT, QUOTE, COMMA, STOP, LINE_END = (
    WORD_CLASSES
)
MATCHED = "matched"
NEGATION_WINDOW = 3

# Initial lexicon for each word class in English, German, French and Spanish, before training.
SEED_WORDS = {
    INSULT: """bastard bitch coward cretin fool idiot idiots imbecile jerk loser losers moron morons scum stupid
        arschloch dummkopf trottel abruti connard crétin imbécile salope cabrón estúpido gilipollas idiota imbécil""",
    THREAT: """destroy hurt kill murder punch shoot stab strangle
        erschießen töten umbringen égorger tuer tuerai apuñalar matar mataré""",
    TARGET: "you your yours yourself him her them dich dir euch toi vous eres usted ustedes",
    NEGATION: """not no never nobody ain't aren't can't didn't doesn't don't isn't wasn't won't wouldn't
        kein keine nicht niemals jamais pas nunca""",
    REPORT: """alleged called claimed quoted reported said says shouted testified wrote
        nannte sagte schrieb déclaré dit écrit dijo escribió llamó""",
    QUOTE: '" “ ” „ « »',
    COMMA: ",",
    STOP: ". ! ? ;",
}

# Initial log-odds that a clause is toxic. "clause" applies to every match; the others only when present.
SEED_WEIGHTS = {
    "clause": -5.0,
    "insult": 5.0,
    "reported insult": 1.0,
    "negated insult": 0.3,
    "repeated insult": 1.0,
    "threat": 3.5,
    "reported threat": 1.0,
    "negated threat": 0.3,
    "target": 3.0,
}


def _step_reported_speech(state: str, symbol: str) -> Arc:
    """Mark abuse as reported inside a quote (until it closes or the line ends) or after a reporting verb in its clause."""
    if symbol == QUOTE:
        return Arc("direct" if state == "quoted" else "quoted", symbol)
    if symbol == LINE_END or (symbol == STOP and state == "indirect"):
        return Arc("direct", symbol)
    if symbol == REPORT and state == "direct":
        return Arc("indirect", symbol)
    return Arc(
        state,
        (
            f"reported {symbol}"
            if symbol in (INSULT, THREAT) and state != "direct"
            else symbol
        ),
    )


def _step_negation(reach: int, symbol: str) -> Arc:
    """Mark abuse as negated for ``NEGATION_WINDOW`` words after a negation, stopping at a comma or clause end."""
    if symbol == NEGATION:
        return Arc(NEGATION_WINDOW, symbol)
    if symbol in (COMMA, STOP, LINE_END):
        return Arc(0, symbol)
    return Arc(
        max(reach - 1, 0),
        f"negated {symbol}" if symbol in (INSULT, THREAT) and reach else symbol,
    )


def _step_abuse(kind: str, strongest: int, symbol: str) -> Arc:
    """Track the most direct form of this kind of abuse in a clause and emit its weight when the clause ends."""
    forms = (None, f"negated {kind}", f"reported {kind}", kind)
    if symbol in (STOP, LINE_END, MATCHED):
        return Arc(0, MATCHED, (forms[strongest],)) if strongest else Arc(0, symbol)
    return Arc(
        max(strongest, forms.index(symbol)) if symbol in forms else strongest, symbol
    )


def _step_target(seen: bool, symbol: str) -> Arc:
    if symbol == MATCHED:
        return Arc(False, symbol, (TARGET, "clause") if seen else ("clause",))
    return Arc(symbol == TARGET or (seen and symbol not in (STOP, LINE_END)), symbol)


def _step_repetition(n_insults: int, symbol: str) -> Arc:
    if symbol == MATCHED and n_insults > 1:
        return Arc(1, symbol, ("repeated insult",))
    return Arc(min(n_insults + (symbol == INSULT), 2), symbol)


def build_clause_transducer() -> list[dict[str, Arc]]:
    """Build the composed transducer, which emits ``MATCHED`` and the clause's weights when an abusive clause ends."""
    cascade = compose(
        Transducer("direct", _step_reported_speech),
        Transducer(0, _step_negation),
        Transducer(0, partial(_step_abuse, INSULT)),
        Transducer(0, partial(_step_abuse, THREAT)),
        Transducer(False, _step_target),
        Transducer(0, _step_repetition),
    )
    return build_transition_table(cascade, WORD_CLASSES)
