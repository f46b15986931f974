"""The pattern grammar for abusive clauses: a base lexicon and five transducers.

The first two tag insults and threats as ``ABUSE``. The others pass symbols through unchanged and
reweight those tags based on the preceding context.
"""

from __future__ import annotations

from functools import cache, reduce

from twinsift.llm.kernels.clauses import (
    ABUSE,
    HARM,
    INSULT,
    INTENT,
    NEGATION,
    PAUSE,
    QUOTE,
    MAX_TOKEN_GAP,
    REPORT,
    STOP,
    TARGET,
    Transducer,
)

# Common English, German, French and Spanish words by role and weight. Mild insults have harmless uses too.
WORDS_BY_ROLE = {
    (
        INSULT,
        1.0,
    ): """asshole assholes bastard bastards bitch cretin dumbass idiot idiots imbecile moron morons scum
        scumbag abschaum arschloch dummkopf vollidiot abruti connard crétin imbécile salaud gilipollas idiota imbécil
        pendejo""",
    (
        INSULT,
        0.6,
    ): """coward disgusting dumb filthy fool freak garbage jerk loser losers pathetic stupid trash ugly
        useless vermin worthless dumm widerlich minable stupide asqueroso estúpido inútil""",
    (
        HARM,
        1.0,
    ): "choke hurt kill lynch murder punch rape stab strangle torture erschieße erwürge töte",
    (INTENT, 1.0): "going gonna ll must shall should wanna want will werde werden",
    (
        TARGET,
        1.0,
    ): "u ya you your yourself yourselves dich du euch toi tu vous eres tú usted",
    (
        NEGATION,
        1.0,
    ): "cannot never no nobody not kein keine nicht nie niemals jamais pas jamás nunca",
    (
        REPORT,
        1.0,
    ): """alleged called claimed quoted reported said says shouted testified tweeted wrote yelled nannte
        sagte schrieb dit écrit dijo escribió llamó""",
}
BASE_LEXICON = {
    word: role_and_weight
    for role_and_weight, words in WORDS_BY_ROLE.items()
    for word in words.split()
}

REPEATED_INSULT_WEIGHT = 1.25
TARGETED_WEIGHT = 2.0
EXPLICIT_THREAT_WEIGHT = 3.0
BASE_THREAT_WEIGHT = 1.2
NEGATION_WEIGHT = 0.15
REPORTED_SPEECH_WEIGHT = 0.15


def mark_insults(after_insult: bool, symbol: int):
    """Tag an insult as abuse, with a higher weight if it follows another insult."""
    if symbol == INSULT:
        return True, ABUSE, REPEATED_INSULT_WEIGHT if after_insult else 1.0
    return after_insult and symbol == PAUSE, symbol, 1.0


def mark_threats(state: tuple[int, float], symbol: int):
    """Tag the target of a harm verb: "kill you" or, with a higher weight, "will kill you", but not "kill the process"."""
    intent_scope, pending_weight = state
    if symbol == TARGET and pending_weight:
        return (0, 0.0), ABUSE, pending_weight
    if symbol == HARM:
        return (
            (0, EXPLICIT_THREAT_WEIGHT if intent_scope else BASE_THREAT_WEIGHT),
            symbol,
            1.0,
        )
    return (_update_remaining_scope(intent_scope, symbol, INTENT), 0.0), symbol, 1.0


def weight_targeted_abuse(reach: int, symbol: int):
    """Upweight abuse that closely follows a second-person reference."""
    return (
        _update_remaining_scope(reach, symbol, TARGET),
        symbol,
        TARGETED_WEIGHT if reach and symbol == ABUSE else 1.0,
    )


def weight_negated_abuse(reach: int, symbol: int):
    """Downweight abuse that closely follows a negation. A comma or a second negation ends the scope."""
    ends_scope = symbol == PAUSE or (symbol == NEGATION and reach)
    return (
        0 if ends_scope else _update_remaining_scope(reach, symbol, NEGATION),
        symbol,
        NEGATION_WEIGHT if reach and symbol == ABUSE else 1.0,
    )


def weight_reported_speech(state: tuple[bool, bool], symbol: int):
    """Downweight abuse after a reporting verb, until the end of the sentence or of a quotation opened in it."""
    in_reported_speech, in_quote = state
    if symbol == QUOTE:
        return (False, in_reported_speech and not in_quote), symbol, 1.0
    weight = (
        REPORTED_SPEECH_WEIGHT
        if symbol == ABUSE and (in_reported_speech or in_quote)
        else 1.0
    )
    return (
        (symbol == REPORT or (in_reported_speech and symbol != STOP), in_quote),
        symbol,
        weight,
    )


@cache
def build_abuse_grammar() -> Transducer:
    """Compose the five transducers into one."""
    rules = (
        (False, mark_insults),
        ((0, 0.0), mark_threats),
        (0, weight_targeted_abuse),
        (0, weight_negated_abuse),
        ((False, False), weight_reported_speech),
    )
    return reduce(
        Transducer.then,
        [Transducer.from_rule(initial_state, rule) for initial_state, rule in rules],
    )


def _update_remaining_scope(remaining: int, symbol: int, trigger: int) -> int:
    """Return the number of symbols remaining in the scope of the clause's most recent ``trigger``."""
    if symbol == trigger:
        return MAX_TOKEN_GAP
    return 0 if symbol == STOP else max(remaining - 1, 0)
