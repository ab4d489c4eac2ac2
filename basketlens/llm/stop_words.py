"""Stop words used to distinguish prose from lists and noise, which tend to lack them."""

# The most common function words in English, German, French and Spanish.
BY_LANGUAGE = {
    "en": "the of and to a in is that it for was on with as be by at this are from have not or an but he we you",
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an er sie",
    "fr": "de la le et les des en un du une que est pour qui dans par sur au pas avec il elle ne se ce ou à",
    "es": "de la que el en y a los del se las por un para con no una su al es lo como más o pero",
}

STOP_WORDS = tuple(
    sorted({word for words in BY_LANGUAGE.values() for word in words.split()})
)
