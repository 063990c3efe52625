"""Executor-side toxicity scoring: look up tokens in a lexicon and score the candidate clauses."""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from latecast.llm.arrays import list_lengths, lengths_to_offsets, chunk_by_size
from latecast.llm.grammar import TRIGGER_SYMBOLS, Grammar, Symbol
from latecast.session import ship_to_executors

ship_to_executors(__name__)

# A lexicon entry is either a full token or a stem: a prefix of one of these lengths followed by '*'.
STEM_LENGTHS = (5, 7)
TOKENS_PER_BATCH = 1 << 19

# Word lists for each grammar symbol. Punctuation is listed only once, under English.
ENGLISH = {
    Symbol.END: (".", "!", "?", ";", "\n"),
    Symbol.PAUSE: (",", "but"),
    Symbol.QUOTE: ('"', "“", "”", "«", "»"),
    Symbol.INSULT: (
        "bastard",
        "cretin",
        "dumb",
        "fool",
        "idiot",
        "imbecile",
        "jerk",
        "moron",
        "scumbag",
        "stupid",
    ),
    Symbol.VIOLENCE: (
        "beat",
        "burn",
        "destroy",
        "hurt",
        "kill",
        "murder",
        "punch",
        "shoot",
        "stab",
        "strangle",
    ),
    Symbol.INTENT: (
        "going",
        "gonna",
        "i'll",
        "shall",
        "should",
        "want",
        "we'll",
        "will",
    ),
    Symbol.TARGET: (
        "her",
        "him",
        "them",
        "you",
        "you're",
        "your",
        "yourself",
        "yourselves",
    ),
    Symbol.NEGATION: (
        "aren't",
        "don't",
        "isn't",
        "never",
        "no",
        "nobody",
        "not",
        "wasn't",
        "won't",
        "wouldn't",
    ),
    Symbol.REPORT: (
        "called",
        "claimed",
        "quoted",
        "reported",
        "said",
        "says",
        "shouted",
        "told",
        "wrote",
    ),
}
GERMAN = {
    Symbol.PAUSE: ("aber", "sondern"),
    Symbol.INSULT: (
        "arschloch",
        "depp",
        "dumm",
        "dumme",
        "dummer",
        "dummkopf",
        "idiotin",
        "mistkerl",
        "trottel",
        "vollidiot",
    ),
    Symbol.VIOLENCE: (
        "abstechen",
        "ermorde",
        "ermorden",
        "erschieße",
        "erschießen",
        "erschlage",
        "erschlagen",
        "ersteche",
        "erstechen",
        "erwürge",
        "erwürgen",
        "schlagen",
        "töte",
        "töten",
        "umbringen",
        "umzubringen",
        "verbrenne",
        "verbrennen",
        "verletze",
        "verletzen",
        "vernichte",
        "vernichten",
        "verprügeln",
        "verprügle",
        "wehtun",
    ),
    Symbol.INTENT: (
        "möchte",
        "soll",
        "sollte",
        "sollten",
        "werd",
        "werde",
        "werden",
        "will",
        "wollen",
    ),
    Symbol.TARGET: (
        "dein",
        "deine",
        "deinem",
        "deinen",
        "deiner",
        "du",
        "euer",
        "eure",
    ),
    Symbol.OBJECT: ("dich", "dir", "euch", "ihm", "ihn", "ihnen"),
    Symbol.NEGATION: ("kein", "keine", "keinen", "keiner", "niemand"),
    Symbol.LATE_NEGATION: ("nicht", "nie", "niemals"),
    Symbol.REPORT: (
        "behauptete",
        "berichtete",
        "gesagt",
        "nannte",
        "rief",
        "sagt",
        "sagte",
        "sagten",
        "schrie",
        "schrieb",
        "zitierte",
    ),
}
FRENCH = {
    Symbol.PAUSE: ("mais",),
    Symbol.INSULT: (
        "abruti",
        "connard",
        "connasse",
        "crétin",
        "crétine",
        "idiote",
        "imbécile",
        "salaud",
        "stupide",
    ),
    Symbol.VIOLENCE: (
        "abattre",
        "assassiner",
        "battre",
        "blesser",
        "brûler",
        "détruirai",
        "détruire",
        "frappe",
        "frapper",
        "frapperai",
        "poignarder",
        "poignarderai",
        "tue",
        "tuer",
        "tuerai",
        "tuerons",
        "égorger",
        "étrangler",
        "étranglerai",
    ),
    Symbol.ATTACK: (
        "t'abattrai",
        "t'abattre",
        "t'assassiner",
        "t'égorge",
        "t'égorger",
        "t'étrangle",
        "t'étrangler",
        "t'étranglerai",
    ),
    Symbol.INTENT: ("allons", "devrait", "va", "vais", "veux", "voudrais", "voulons"),
    Symbol.TARGET: ("t'es", "toi", "tu", "vos", "votre"),
    Symbol.OBJECT: ("te", "vous"),
    Symbol.NEGATION: (
        "aucun",
        "aucune",
        "jamais",
        "n'allons",
        "n'es",
        "n'est",
        "n'êtes",
        "ne",
        "pas",
    ),
    Symbol.REPORT: (
        "affirmé",
        "cité",
        "crié",
        "disait",
        "dit",
        "déclaré",
        "rapporté",
        "traité",
        "écrit",
    ),
}
SPANISH = {
    Symbol.PAUSE: ("pero", "sino"),
    Symbol.INSULT: (
        "cabrón",
        "cretino",
        "estúpida",
        "estúpido",
        "gilipollas",
        "idiota",
        "imbécil",
        "tonta",
        "tonto",
    ),
    Symbol.VIOLENCE: (
        "apuñalar",
        "asesinar",
        "destruir",
        "destruiré",
        "disparar",
        "estrangular",
        "golpear",
        "golpearé",
        "herir",
        "matar",
        "mataremos",
        "mataré",
        "mato",
        "quemar",
        "quemaré",
    ),
    Symbol.ATTACK: (
        "apuñalarte",
        "asesinarte",
        "destruirte",
        "dispararte",
        "estrangularte",
        "golpearte",
        "herirte",
        "matarle",
        "matarles",
        "mataros",
        "matarte",
        "quemarte",
    ),
    Symbol.INTENT: ("debería", "queremos", "quiero", "vamos", "voy"),
    Symbol.TARGET: (
        "ella",
        "ellas",
        "ellos",
        "eres",
        "ti",
        "tu",
        "tus",
        "tú",
        "usted",
        "ustedes",
        "él",
    ),
    Symbol.OBJECT: ("os", "te"),
    Symbol.NEGATION: ("jamás", "nadie", "ni", "no", "nunca", "tampoco"),
    Symbol.REPORT: (
        "afirmó",
        "citó",
        "contó",
        "dice",
        "dicho",
        "dijeron",
        "dijo",
        "escribió",
        "gritó",
        "informó",
        "llamó",
    ),
}
LANGUAGES = (ENGLISH, GERMAN, FRENCH, SPANISH)

Lexicon = Mapping[str, tuple[Symbol, float]]


def build_lexicon(*languages: Mapping[Symbol, tuple[str, ...]]) -> Lexicon:
    """Map each word to its symbol and a strength of 1.0."""
    return {
        word: (symbol, 1.0)
        for language in languages
        for symbol, words in language.items()
        for word in words
    }


def score_clauses(
    token_lists: pa.ListArray, lexicon: Lexicon, grammar: Grammar
) -> pa.StructArray:
    """Score each token list: `n_tokens`, matching `n_clauses`, total `weight` and maximum weight (`worst_clause`)."""
    lengths = list_lengths(token_lists)
    counts = np.zeros(len(lengths), np.int64)
    totals = np.zeros(len(lengths))
    max_weights = np.zeros(len(lengths))
    for batch in chunk_by_size(lengths, TOKENS_PER_BATCH):
        symbols, strengths = _lookup_tokens(token_lists[batch].flatten(), lexicon)
        offsets = lengths_to_offsets(lengths[batch])
        bounds = np.sort(
            np.concatenate([offsets, np.flatnonzero(symbols == Symbol.END) + 1])
        )
        for clause in np.unique(
            np.searchsorted(
                bounds, np.flatnonzero(np.isin(symbols, TRIGGER_SYMBOLS)), "right"
            )
        ):
            span = slice(bounds[clause - 1], bounds[clause])
            weight = grammar.weigh(symbols[span].tolist(), strengths[span].tolist())
            row = batch.start + np.searchsorted(offsets, span.start, "right") - 1
            counts[row] += weight > 0
            totals[row] += weight
            max_weights[row] = max(max_weights[row], weight)
    names = ["n_tokens", "n_clauses", "weight", "worst_clause"]
    return pa.StructArray.from_arrays([lengths, counts, totals, max_weights], names)


def _lookup_tokens(tokens: pa.Array, lexicon: Lexicon) -> tuple[np.ndarray, np.ndarray]:
    """Look up each token's symbol and strength by exact match, then longest stem, defaulting to a plain word."""
    encoded = tokens.cast(pa.string()).dictionary_encode()
    vocabulary = encoded.dictionary
    entries = pa.array(list(lexicon), pa.string())
    stems = [
        pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(vocabulary, 0, length), "*", ""
        )
        for length in reversed(STEM_LENGTHS)
    ]
    matches = pc.coalesce(
        *[pc.index_in(forms, entries) for forms in (vocabulary, *stems)]
    ).fill_null(len(lexicon))
    entry_indices = matches.to_numpy()[encoded.indices.to_numpy()]
    symbols, strengths = zip(*lexicon.values(), (Symbol.WORD, 1.0))
    return np.array(symbols, np.int8)[entry_indices], np.array(strengths)[entry_indices]
