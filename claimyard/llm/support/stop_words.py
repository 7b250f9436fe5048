"""Common stop words, whose frequency distinguishes prose from lists and menus."""

from __future__ import annotations

# Articles, prepositions, conjunctions, pronouns and auxiliary verbs, by language code.
_BY_LANGUAGE = {
    "de": """aber als am an auch auf aus bei das dass dem den der des die ein eine einem einen
        einer er es für hat ich im in ist mit nach nicht noch oder sich sie sind um und von war
        werden wie wir wird zu""",
    "en": """a about all an and are as at be been but by can for from had has have he her his i if
        in is it its not of on one or she so that the their there they this to was we were when
        which who will with would you""",
    "es": """a al como con de del el en es esta este fue ha la las le lo los más no o para pero por
        que se sin sobre son su sus un una y ya""",
    "fr": """à au aux avec ce ces cette dans de des du elle en est et il ils je la le les mais ne
        nous on ont ou par pas plus pour que qui sa se ses son sont sur un une vous""",
}

LANGUAGES = tuple(_BY_LANGUAGE)
STOP_WORDS = frozenset(
    word for words in _BY_LANGUAGE.values() for word in words.split()
)
