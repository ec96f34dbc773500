"""Stop word lists. A text's stop word ratio distinguishes prose from lists, menus and noise."""

# The most common articles, pronouns, prepositions, conjunctions and auxiliaries in each language.
STOP_WORDS_BY_LANGUAGE = {
    "de": """aber als am an auch auf aus bei bis das dass dem den der des die durch ein eine einem
        einen einer er es für hat ich im in ist mit nach nicht noch nur oder sich sie sind so über
        um und von vor war werden wie wir wird zu zum zur""",
    "en": """a about after all also an and are as at be been but by can for from had has have he
        her his i if in into is it its more no not of on or our she so than that the their there
        they this to was we were what when which who will with would you your""",
    "es": """a al como con de del el en es esta este fue ha la las le lo los más me no o para pero
        por que se si sin sobre son su sus un una y ya""",
    "fr": """à au aux avec ce cette dans de des du elle en est et il ils je la le les mais ne nous
        on ou par pas plus pour que qui sa se ses son sont sur un une vous""",
}

STOP_WORDS = frozenset(
    word for words in STOP_WORDS_BY_LANGUAGE.values() for word in words.split()
)
