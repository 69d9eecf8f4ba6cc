"""The word-role lexicon and the clause tokenizer."""

import string
from collections.abc import Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from orderpulse.llm.texts import (
    Words,
    to_byte_buffer,
    from_byte_buffer,
    split_words,
    translate_bytes,
)
from orderpulse.llm.toxicity.grammar import WordRole

# Words by role in English, German, French and Spanish, one language per line, as normalised by `tokenize_clauses`.
SEED_WORDS = {
    WordRole.END: ". but aber mais pero",
    WordRole.PAUSE: ",",
    WordRole.FILLER: """
        such so very really just all of to total complete absolute utter little big whole entire damn bloody fucking
        ganz sehr
        vraiment très
        tan muy""",
    WordRole.COPULA: """
        are is am be were was
        bist seid ist sind
        es est êtes
        eres sois""",
    WordRole.INDEFINITE: """
        a an
        ein eine
        un une
        una""",
    WordRole.DEFINITE: """
        the my our his their its
        der die das den
        le la les
        el los las""",
    WordRole.SPEAKER: """
        i we ive weve
        ich wir
        je jai nous
        yo nosotros""",
    WordRole.TARGET: """
        you yourself yourselves yall u
        du dich dir euch
        tu toi vous
        tú usted ustedes vosotros""",
    WordRole.TARGET_IS: "youre",
    WordRole.POSSESSIVE: """
        your ur
        dein deine deinen eure
        ton ta tes votre vos
        tus vuestra""",
    WordRole.PERSON: """
        he she they him her them everyone family mother mom father dad wife husband kids children son daughter
        familie mutter vater kinder
        famille mère père enfants
        familia madre padre hijos""",
    WordRole.NEGATION: """
        not no never nobody isnt wasnt dont doesnt didnt wont wouldnt cant
        nicht kein keine nie niemals
        pas jamais
        nunca jamás""",
    WordRole.REPORT: """
        said says wrote writes called calls told claimed quoted reported shouted
        sagte schrieb nannte
        dit écrit traité
        dijo escribió llamó""",
    WordRole.INTENT: """
        will shall gonna going should
        werde werden
        vais allons
        voy vamos""",
    WordRole.CALL: "hey oi listen up off away lost",
    WordRole.GROUP: "people guys folks",
    WordRole.DENYING_COPULA: "arent werent aint",
    WordRole.THING: "it this that which",
    WordRole.OWN_INTENT: "ill",
    WordRole.VIOLENCE: """
        kill murder stab shoot strangle hurt punch rape lynch torture
        töte erschieße ersteche
        tuer frapper
        matar apuñalar""",
    WordRole.SLIGHT: """
        pig rat dog cow snake parasite garbage joke fat ugly useless filthy dumb fool
        schwein ratte dumm
        porc ordure
        cerdo basura""",
    WordRole.LOADED: "trash clown scum jerk",
    WordRole.INSULT: """
        idiot idiots moron morons imbecile cretin loser losers scumbag bastard asshole bitch
        stupid pathetic worthless disgusting
        arschloch trottel dummkopf abschaum
        connard salaud crétin abruti imbécile
        idiota imbécil estúpido gilipollas pendejo""",
}

# Insults can also be matched by stem, i.e. a prefix of one of these lengths. The stem marker never occurs in a word.
STEM_LENGTHS, STEM_MARK = range(4, 9), "*"

# Idioms that only add emphasis, although their individual words would negate or end a clause.
_EMPHASIS_PATTERN = r"\b(?:nothing but|not only|not just|but also)\b"

CLAUSE_ENDS, PAUSES = ".!?;\n", ",:"

_WORD_SEPARATORS = "".join(sorted(set(string.punctuation) - set(CLAUSE_ENDS + PAUSES)))
_PUNCTUATION_TABLE = bytes.maketrans(
    (CLAUSE_ENDS + PAUSES + _WORD_SEPARATORS).encode(),
    b"." * len(CLAUSE_ENDS) + b"," * len(PAUSES) + b" " * len(_WORD_SEPARATORS),
)


def tokenize_clauses(texts: pa.LargeStringArray) -> Words:
    """Split each text into lowercase words without apostrophes, emitting "," for pauses and "." after every clause."""
    lowercased = pc.replace_substring_regex(pc.utf8_lower(texts), r"['’\p{Cf}]", "")
    cleaned = pc.replace_substring_regex(lowercased, r"[^\pL\pM\pN\x00-\x7f]", " ")
    cleaned = pc.replace_substring_regex(cleaned, _EMPHASIS_PATTERN, "just")
    data, offsets = to_byte_buffer(pc.utf8_replace_slice(cleaned, 2**31, 2**31, "."))
    delimited = from_byte_buffer(translate_bytes(data, _PUNCTUATION_TABLE), offsets)
    return split_words(
        pc.replace_substring(pc.replace_substring(delimited, ".", " . "), ",", " , ")
    )


def _build_seed_roles() -> dict[str, int]:
    return {
        word: int(role) for role, words in SEED_WORDS.items() for word in words.split()
    }


@dataclass(frozen=True)
class Lexicon:
    """The ``roles`` of known words, and ``learned`` insults with confidence scores from 0 to 1.

    A learned term is a word, or a stem followed by ``STEM_MARK``.
    """

    roles: Mapping[str, int] = field(default_factory=_build_seed_roles)
    learned: Mapping[str, float] = field(default_factory=dict)

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's role and the confidence used to weight its matches."""
        confidence = _lookup_values(words, self.learned, 0.0)
        stems = {
            term[:-1]: weight
            for term, weight in self.learned.items()
            if term.endswith(STEM_MARK)
        }
        for length in set(map(len, stems)):
            confidence = np.maximum(
                confidence,
                _lookup_values(pc.utf8_slice_codeunits(words, 0, length), stems, 0.0),
            )
        roles = _lookup_values(words, self.roles, WordRole.OTHER)
        is_learned = (roles == WordRole.OTHER) & (confidence > 0)
        return np.where(is_learned, WordRole.INSULT, roles).astype(np.int8), np.where(
            is_learned, confidence, 1.0
        )


def _lookup_values(
    words: pa.Array, table: Mapping[str, float], default: float
) -> np.ndarray:
    indices = (
        pc.index_in(words, pa.array(list(table), words.type)).fill_null(-1).to_numpy()
    )
    return np.array([*table.values(), default])[indices]
