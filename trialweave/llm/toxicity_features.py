"""Vectorized extraction of dense features for toxicity classification.

Texts are tokenized and dictionary-encoded, so each distinct token in a batch is processed once.
"""

import re
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from trialweave.llm.batches import to_bytes_and_offsets, split_at_offsets

# Abusive words by category, in English, German, French and Spanish.
LEXICONS = {
    "insult": """abruti arschloch bastard brainless buffoon clown clowns connard coward creep cretin
        crétin degenerate depp dimwit disgusting dumb dummkopf estúpido filth filthy fool fools
        freak garbage gilipollas hideous idiot idiota idiotic idiots ignorant imbecile imbécil
        imbécile incompetent jerk liar loser losers lowlife moron moronic morons parasite pathetic
        repulsive scum scumbag stupid trash trottel ugly useless vermin vile worthless""".split(),
    "profanity": """arse ass asshole bitch bollocks bullshit cabrón crap damn dick fuck fucked
        fucker fucking joder merde mierda piss prick putain scheisse scheiße shit shitty
        wanker""".split(),
    "threat": """choke crève destroy hate hurt kill matar murder punch shoot slap stab strangle
        tuer umbringen verrecke""".split(),
}

_SECOND_PERSON = (
    """you your yours yourself yourselves u ur du dich dir dein deine euch tu toi vous
    votre tú usted ustedes eres""".split()
)

# A learned term is either a whole word with a trailing space or a prefix of one of these lengths.
_STEM_LENGTHS = (5, 6, 7)

# Thresholds for counting learned terms. Purity is the toxic fraction of texts containing a term.
# Trees pick the first of equally good split features, so the highest threshold comes first.
PURITY_LEVELS = (0.9, 0.8, 0.7, 0.6, 0.5)

_CONTEXT_WINDOW_WORDS = 4
_PASSAGE_WORDS = 100

_STYLE_PATTERNS = {
    "capitalised": r"^\p{Lu}",
    "all_capitals": r"^\P{Ll}*\p{Lu}\p{Lu}\P{Ll}*$",
    "exclamation": "!",
    "question": r"\?",
    "punctuation_run": "[!?*#$%&@]{2}",
    "lone_letter": r"^\pL$",
}

_OBFUSCATION_PATTERN = r"\pL[013457@$*!]+\pL|^[01345@$]\pL\pL|aaa|eee|iii|ooo|uuu"
_LEETSPEAK_TABLE = str.maketrans("013457@$!", "oieastasi")

_BYTE_TO_SPACE_TABLE = np.arange(256, dtype=np.uint8)
_BYTE_TO_SPACE_TABLE[list(b"\"'(),-./:;<=>[\\]_`{|}~")] = ord(" ")

_HIT_KINDS = ["listed", *(f"abuse_{level}" for level in PURITY_LEVELS)]
_RATE_KINDS = [
    *LEXICONS,
    *_STYLE_PATTERNS,
    "second_person",
    "masked",
    "masked_abuse",
    "aimed_abuse",
]

# Text length is deliberately excluded, so that a very long clean text does not look toxic.
FEATURES = [
    *(f"{kind}_rate" for kind in _RATE_KINDS),
    *(
        f"{kind}_{measure}"
        for kind in _HIT_KINDS
        for measure in ("rate", "recurring_rate")
    ),
    "listed_peak",
    "second_person_closeness",
]


class Tokens:
    """A tokenized batch. Each token has a ``text`` index and a ``form`` index into ``forms``."""

    def __init__(self, texts: pa.Array):
        data, offsets = to_bytes_and_offsets(texts.fill_null(""))
        token_lists = pc.ascii_split_whitespace(
            split_at_offsets(_BYTE_TO_SPACE_TABLE[data], offsets).view(
                pa.large_string()
            )
        )
        encoded = pc.dictionary_encode(token_lists.flatten())
        form_ids = encoded.indices.to_numpy()
        is_nonempty = pc.binary_length(encoded.dictionary).to_numpy()[form_ids] > 0
        self.n_texts = len(texts)
        self.text = pc.list_parent_indices(token_lists).to_numpy()[is_nonempty]
        self.form = form_ids[is_nonempty]
        self.forms = encoded.dictionary.cast(pa.string())

        normalized = pc.utf8_trim(pc.utf8_lower(self.forms), "!?*#%&+^¡¿«»“”„‘’…")
        self.masked = pc.match_substring_regex(normalized, _OBFUSCATION_PATTERN)
        deobfuscated = pa.array(
            map(_deobfuscate, normalized.filter(self.masked).to_pylist()), pa.string()
        )
        self.words = pc.replace_with_mask(normalized, self.masked, deobfuscated)

    def terms(self) -> pa.Array:
        """Return the whole-word term of every form, followed by the stems of each length."""
        whole_words = pc.binary_join_element_wise(self.words, " ", "")
        stems = [
            pc.utf8_slice_codeunits(whole_words, 0, length) for length in _STEM_LENGTHS
        ]
        return pa.concat_arrays([whole_words, *stems])

    def among(self, words: list[str]) -> np.ndarray:
        """Return a mask of the forms whose normalized word is in ``words``."""
        return np.asarray(pc.is_in(self.words, pa.array(words)))

    def places(self, form_mask: np.ndarray | pa.Array) -> np.ndarray:
        """Return token positions of the selected forms, with the text index in the high 32 bits."""
        indices = np.flatnonzero(np.asarray(form_mask)[self.form])
        return (self.text[indices] << 32) + indices

    def count(self, positions: np.ndarray) -> np.ndarray:
        """Count the ``positions`` in each text."""
        return np.bincount(positions >> 32, minlength=self.n_texts)

    def greatest(self, positions: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Return the maximum value over each text's ``positions``, or 0 if it has none."""
        result = np.zeros(self.n_texts)
        np.maximum.at(result, positions >> 32, values)
        return result


def count_terms(
    texts: pa.Array, labels: np.ndarray, folds: np.ndarray, n_folds: int
) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct terms and their per-fold document frequencies, clean first, then toxic.

    Toxic texts with more than one built-in lexicon match are skipped: those matches already explain
    the label, so it is no evidence about the other words.
    """
    tokens = Tokens(texts)
    lexicon_hits = tokens.places(
        tokens.among([word for words in LEXICONS.values() for word in words])
    )
    is_informative = ~((labels == 1) & (tokens.count(lexicon_hits) > 1))[tokens.text]

    terms = pc.dictionary_encode(tokens.terms())
    term_ids_by_form = (
        terms.indices.to_numpy().reshape(1 + len(_STEM_LENGTHS), -1).astype(np.int64)
    )
    pairs = (
        term_ids_by_form[:, tokens.form[is_informative]] * len(texts)
        + tokens.text[is_informative]
    )
    pairs = np.sort(pairs, axis=None)
    term_ids, text_ids = np.divmod(pairs[np.diff(pairs, prepend=-1) > 0], len(texts))
    bin_ids = (term_ids * 2 + labels[text_ids]) * n_folds + folds[text_ids]
    counts = np.bincount(bin_ids, minlength=len(terms.dictionary) * 2 * n_folds)
    return terms.dictionary, counts.reshape(-1, 2 * n_folds)


def dense_features(texts: pa.Array, learned: Mapping[str, float]) -> pa.Array:
    """Return one ``FEATURES`` vector per text. ``learned`` maps learned terms to their purity."""
    tokens = Tokens(texts)
    n_words = np.bincount(tokens.text, minlength=len(texts))

    lexicon_indices = pc.index_in(
        tokens.terms(), pa.array(list(learned), pa.string())
    ).fill_null(-1)
    term_purity = np.array([*learned.values(), 0.0])[lexicon_indices.to_numpy()]
    form_purity = term_purity.reshape(1 + len(_STEM_LENGTHS), -1).max(axis=0)

    masks = {kind: tokens.among(words) for kind, words in LEXICONS.items()}
    masks["listed"] = np.any(list(masks.values()), axis=0)
    masks |= {
        f"abuse_{level}": masks["listed"] | (form_purity >= level)
        for level in PURITY_LEVELS
    }
    masks["abuse"] = masks[f"abuse_{max(PURITY_LEVELS)}"]
    masks |= {
        kind: pc.match_substring_regex(tokens.forms, pattern)
        for kind, pattern in _STYLE_PATTERNS.items()
    }
    masks["second_person"] = tokens.among(_SECOND_PERSON)
    masks["masked"] = np.asarray(tokens.masked)
    masks["masked_abuse"] = masks["masked"] & masks["abuse"]

    positions = {kind: tokens.places(mask) for kind, mask in masks.items()}
    distance = _distance_to_nearest(positions["abuse"], positions["second_person"])
    positions["aimed_abuse"] = positions["abuse"][distance <= _CONTEXT_WINDOW_WORDS]
    closeness = np.where(distance <= _PASSAGE_WORDS, 1 / np.maximum(distance, 1), 0)

    lexicon_hits = positions["listed"]
    hits_per_passage = np.searchsorted(
        lexicon_hits, lexicon_hits + _PASSAGE_WORDS
    ) - np.arange(len(lexicon_hits))

    features = {
        "listed_peak": tokens.greatest(lexicon_hits, hits_per_passage),
        "second_person_closeness": tokens.greatest(positions["abuse"], closeness),
    }
    for kind, hits in positions.items():
        count = tokens.count(hits)
        features[f"{kind}_rate"] = count / np.maximum(n_words, 1)
        # Exclude the first hit, since a single chance match inflates the rate of a short text.
        features[f"{kind}_recurring_rate"] = np.maximum(count - 1, 0) / np.maximum(
            n_words, 1
        )
    values = np.column_stack([features[name] for name in FEATURES]).ravel()
    return pa.FixedSizeListArray.from_arrays(values, len(FEATURES)).cast(
        pa.list_(pa.float64())
    )


def _deobfuscate(word: str) -> str:
    """Undo leetspeak and character repetition: ``1d10t`` and ``idiooot`` become ``idiot``."""
    return re.sub(r"(.)\1{2,}", r"\1", word.translate(_LEETSPEAK_TABLE))


def _distance_to_nearest(positions: np.ndarray, targets: np.ndarray) -> np.ndarray:
    targets = np.concatenate([[-(2**61)], targets, [2**61]])
    next_index = np.searchsorted(targets, positions)
    return np.minimum(
        targets[next_index] - positions, positions - targets[next_index - 1]
    )
