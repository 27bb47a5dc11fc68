"""Cheap, noisy labeling functions for toxic text. The label model estimates their accuracy."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starmart.llm.terms import Terms

# Words that often, but not always, indicate abuse.
LEXICONS = {
    "insults": """buffoon clown cretin dimwit dumbass fool idiot idiots imbecile jerk loser losers
        lowlife moron morons scum scumbag vermin""".split(),
    "contempt": """brainless despicable disgusting dumb filthy garbage pathetic repulsive stupid
        trash ugly useless vile worthless""".split(),
    "profanity": "asshole bastard bitch bullshit crap fuck fucking prick shit wanker".split(),
    "foreign_insults": """abruti connard crétin ordure salaud arschloch dummkopf trottel vollidiot
        cabrón estúpido gilipollas idiota imbécil pendejo""".split(),
}
# Regex patterns (RE2 syntax) for phrasing that often indicates abuse.
PATTERNS = {
    "name_calling": r"(?i)\byou(?:'re| are) (?:such|nothing but|just) an? ",
    "threats": r"(?i)\b(?:will|'ll|gonna|going to) (?:beat|destroy|hurt|kill) you\b",
    "dismissals": r"(?i)\b(?:drop dead|go to hell|kill yourself|nobody likes you|shut up)\b",
    "masked_swearing": r"\b[A-Za-z][*#@$%]{2,}[a-z]",
    "shouting": r"[A-Z]{4}!!",
}
# Each text's votes are packed into a bitmask, and the label model counts every distinct bitmask.
MAX_LABELING_FUNCTIONS = 20
# Minimum length-normalized term count at which a lexicon flags a text.
MIN_EVIDENCE = 0.5


@dataclass(frozen=True)
class LabelingFunctions:
    """Named lexicons of lowercase terms and named regex patterns. Each flags a text or abstains."""

    lexicons: Mapping[str, Sequence[str]] = field(default_factory=LEXICONS.copy)
    patterns: Mapping[str, str] = field(default_factory=PATTERNS.copy)

    def __post_init__(self):
        if len(self.names) > MAX_LABELING_FUNCTIONS:
            raise ValueError(f"there can be {MAX_LABELING_FUNCTIONS} voters at most")

    @property
    def names(self) -> list[str]:
        return [*self.lexicons, *self.patterns]

    def vote(self, texts: pa.Array) -> pa.Array:
        """Return a bitmask per text, with bit n set if labeling function n flags the text."""
        vocabulary = sorted(set().union(*self.lexicons.values()))
        term_matrix = Terms(texts).occurrences(vocabulary)
        flags = [
            term_matrix.times(np.isin(vocabulary, lexicon)) >= MIN_EVIDENCE
            for lexicon in self.lexicons.values()
        ]
        flags += [
            np.array(pc.match_substring_regex(texts, p)) for p in self.patterns.values()
        ]
        return pa.array((1 << np.arange(len(flags))) @ np.array(flags))

    def flags(self, votes: np.ndarray) -> np.ndarray:
        """Unpack ``vote`` bitmasks into a binary matrix with one column per labeling function."""
        return votes[:, np.newaxis] >> np.arange(len(self.names)) & 1
