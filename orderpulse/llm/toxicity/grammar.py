"""The clause grammar, composed from five small transducers over word roles.

The composed transducer emits ``INSULT``, ``AIMED_INSULT`` or ``THREAT`` at the end of a pattern, on an arc that
carries the match weight. Every transducer resets to its start state at the end of a clause.
"""

from dataclasses import dataclass
from enum import IntEnum, auto

from orderpulse.llm.toxicity.transducers import (
    CompiledTransducer,
    Transducer,
    compose,
    compile_transducer,
)


class WordRole(IntEnum):
    """The role of a word in a clause. ``AIMED_INSULT`` and ``THREAT`` are only emitted by the grammar.

    A ``SLIGHT`` ("pig") is offensive only when aimed at a target. A ``LOADED`` word ("trash") is offensive unless it
    refers to a definite thing.
    """

    OTHER = 0
    END = auto()
    PAUSE = auto()
    FILLER = auto()
    COPULA = auto()
    INDEFINITE = auto()
    DEFINITE = auto()
    SPEAKER = auto()
    TARGET = auto()
    TARGET_IS = auto()
    POSSESSIVE = auto()
    PERSON = auto()
    NEGATION = auto()
    REPORT = auto()
    INTENT = auto()
    CALL = auto()
    GROUP = auto()
    DENYING_COPULA = auto()
    THING = auto()
    OWN_INTENT = auto()
    VIOLENCE = auto()
    SLIGHT = auto()
    LOADED = auto()
    INSULT = auto()
    AIMED_INSULT = auto()
    THREAT = auto()


ABUSE_ROLES = (WordRole.SLIGHT, WordRole.LOADED, WordRole.INSULT)
DETERMINER_ROLES = (WordRole.INDEFINITE, WordRole.DEFINITE, WordRole.POSSESSIVE)

# Fine-grained roles that only the target or threat transducer distinguishes, mapped to the roles it emits instead.
ROLE_MAP_AFTER_TARGET = {
    WordRole.CALL: WordRole.OTHER,
    WordRole.GROUP: WordRole.PERSON,
    WordRole.DENYING_COPULA: WordRole.NEGATION,
}
ROLE_MAP_AFTER_THREAT = {
    WordRole.THING: WordRole.OTHER,
    WordRole.OWN_INTENT: WordRole.INTENT,
}

# A clause without one of these roles cannot match.
TRIGGER_ROLES = (WordRole.VIOLENCE, *ABUSE_ROLES)
MATCH_ROLES = (WordRole.INSULT, WordRole.AIMED_INSULT, WordRole.THREAT)

# The scope of a negation, speaker or intent ends after this many ordinary (OTHER) words.
SCOPE_WORDS = 2


@dataclass(frozen=True)
class GrammarWeights:
    """Base match weights and their context multipliers. The defaults are the initial values for fitting."""

    insult: float = 1.0
    threat: float = 1.5
    aimed: float = 3.0
    intended: float = 3.0
    negated: float = 0.1
    reported: float = 0.15


def build_clause_grammar(
    weights: GrammarWeights = GrammarWeights(),
) -> CompiledTransducer:
    """Compose the five transducers and compile the result."""
    patterns = (
        target(weights.aimed),
        insult(weights.insult),
        threat(weights.threat, weights.intended),
    )
    return compile_transducer(
        compose(
            *patterns, negation(weights.negated), reported_speech(weights.reported)
        ),
        len(WordRole),
    )


def target(factor: float) -> Transducer:
    """Build a transducer that tags abuse directed at a target as ``AIMED_INSULT``.

    Covers direct address ("you idiot") and predicates ("your mother is a pig"). A plain insult also counts as aimed
    after a call ("go away, idiot") or in inverted word order ("what an idiot you are").
    """
    entry_states = {
        WordRole.TARGET: "addressed",
        WordRole.TARGET_IS: "described",
        WordRole.POSSESSIVE: "owned",
        WordRole.COPULA: "asked",
    }
    entry_states |= {
        WordRole.DENYING_COPULA: "asked",
        WordRole.CALL: "calling",
        WordRole.INSULT: "named",
    }
    addressed_transitions = {
        WordRole.COPULA: "described",
        WordRole.FILLER: "addressed",
        WordRole.GROUP: "addressed",
    }
    transitions = {
        "calling": {WordRole.PAUSE: "called"},
        "called": {WordRole.FILLER: "called"},
        "named": {WordRole.TARGET: "turned"},
        "turned": addressed_transitions,
        "asked": {WordRole.TARGET: "described"},
        "owned": {WordRole.PERSON: "addressed", WordRole.FILLER: "owned"},
        "addressed": addressed_transitions,
        "described": dict.fromkeys(
            (
                WordRole.FILLER,
                WordRole.INDEFINITE,
                WordRole.DEFINITE,
                WordRole.NEGATION,
            ),
            "described",
        ),
    }

    def arc(state: str | None, role: int) -> tuple[str | None, int, float]:
        if (
            role in ABUSE_ROLES
            and state in ("addressed", "described", "turned")
            or (state, role) == ("called", WordRole.INSULT)
        ):
            return (
                "described" if state == "described" else "addressed",
                WordRole.AIMED_INSULT,
                factor,
            )
        if (state, role) == ("turned", WordRole.COPULA):
            return "described", WordRole.AIMED_INSULT, factor
        output = ROLE_MAP_AFTER_TARGET.get(role, role)
        state_transitions = transitions.get(state, {})
        return (
            state_transitions.get(role)
            or state_transitions.get(output)
            or entry_states.get(role),
            output,
            1.0,
        )

    return Transducer(None, arc)


def insult(weight: float) -> Transducer:
    """Build a transducer that applies ``weight`` to insults.

    Untargeted slights, and loaded words that refer to definite things ("the trash"), are emitted as ``OTHER``.
    """

    def arc(is_definite: bool, role: int) -> tuple[bool, int, float]:
        if role == WordRole.SLIGHT or role == WordRole.LOADED and is_definite:
            return False, WordRole.OTHER, 1.0
        output = WordRole.INSULT if role == WordRole.LOADED else role
        return (
            role in (WordRole.DEFINITE, WordRole.POSSESSIVE),
            output,
            weight if output in MATCH_ROLES else 1.0,
        )

    return Transducer(False, arc)


def threat(weight: float, intent_factor: float) -> Transducer:
    """Build a transducer that matches a violent verb whose object is a target or another person.

    A declared intent multiplies the weight by ``intent_factor``. A statement of what a thing will do ("this will
    hurt you") is treated as a warning, not a threat.
    """

    def arc(
        state: tuple[int, str | None], role: int
    ) -> tuple[tuple[int, str | None], int, float]:
        (intent_scope, phrase), output = state, ROLE_MAP_AFTER_THREAT.get(role, role)
        if role == WordRole.VIOLENCE:
            return (
                (
                    0,
                    (
                        None
                        if phrase == "warning"
                        else "intended" if intent_scope else "bare"
                    ),
                ),
                role,
                1.0,
            )
        if phrase in ("intended", "bare") and role in (
            WordRole.TARGET,
            WordRole.PERSON,
        ):
            return (
                (0, None),
                WordRole.THREAT,
                weight * intent_factor if phrase == "intended" else weight,
            )
        if role == WordRole.THING:
            phrase = "thing"
        elif (phrase, role) == ("thing", WordRole.INTENT):
            phrase = "warning"
        elif role != WordRole.FILLER and not (
            phrase in ("intended", "bare") and role in (*DETERMINER_ROLES, *MATCH_ROLES)
        ):
            phrase = None
        return (_next_scope(intent_scope, output, WordRole.INTENT), phrase), output, 1.0

    return Transducer((0, None), arc)


def negation(factor: float) -> Transducer:
    """Build a transducer that downweights matches within the scope of a negation.

    A pause, a new subject or a direct address ends the scope. A target suspends the negation (encoded as a negative
    scope) until a copula shows that the target is not a direct address.
    """

    def arc(scope: int, role: int) -> tuple[int, int, float]:
        if (
            role == WordRole.SPEAKER
            or role in (WordRole.TARGET, WordRole.TARGET_IS)
            and scope == SCOPE_WORDS
        ):
            return 0, role, 1.0
        if role == WordRole.TARGET or role == WordRole.COPULA and scope < 0:
            return -scope, role, 1.0
        return (
            _next_scope(max(scope, 0), role, WordRole.NEGATION),
            role,
            factor if scope > 0 and role in MATCH_ROLES else 1.0,
        )

    return Transducer(0, arc)


def reported_speech(factor: float) -> Transducer:
    """Build a transducer that downweights matches from a reporting verb to the end of its clause, except in self-quotes."""

    def arc(state: tuple[int, bool], role: int) -> tuple[tuple[int, bool], int, float]:
        speaker_scope, reporting = state
        next_reporting = (
            role == WordRole.REPORT
            and not speaker_scope
            or reporting
            and role != WordRole.END
        )
        has_other_subject = (
            role in (WordRole.TARGET, WordRole.PERSON, WordRole.COPULA)
            or next_reporting
        )
        speaker_scope = (
            0
            if has_other_subject
            else _next_scope(speaker_scope, role, WordRole.SPEAKER)
        )
        return (
            (speaker_scope, next_reporting),
            role,
            factor if reporting and role in MATCH_ROLES else 1.0,
        )

    return Transducer((0, False), arc)


def _next_scope(scope: int, role: int, opening_role: WordRole) -> int:
    if role == opening_role:
        return SCOPE_WORDS
    return (
        0
        if role in (WordRole.END, WordRole.PAUSE)
        else max(scope - (role == WordRole.OTHER), 0)
    )
