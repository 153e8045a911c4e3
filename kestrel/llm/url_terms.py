"""The vocabulary of the URL filter, by category and language.

An entry lists the forms of one term, which count once however many of them a
URL holds.  Terms are lower-case and stand between other characters than letters
and digits, so words that sites like to write together are formed by rule.
"""

from __future__ import annotations

#: Terms that block a URL on their own.
STRICT = {
    ("adult", "en"): ["porn porno porns pornos pornography", "xxx", "hentai", "camgirl camgirls", "escort-service escorts",
                      "milf milfs", "blowjob blowjobs", "cumshot cumshots", "gangbang gangbangs", "xvideos", "nsfw"],
    ("adult", "de"): ["pornofilm pornofilme", "sexfilm sexfilme", "sexkontakte", "hobbyhuren"],
    ("adult", "fr"): ["pornographie", "sexe-gratuit", "plan-cul plancul"],
    ("adult", "es"): ["pornografia", "sexo-gratis sexogratis", "putas"],
    ("drugs", "any"): ["viagra", "cialis", "levitra", "kamagra"],
    ("piracy", "any"): ["warez", "nulled"],
    ("gambling", "any"): ["jackpot jackpots"],
}
#: Strict words that are often written together with the words below, before or after them.
JOINED = ["porn", "porno", "sex", "xxx", "hentai"]
JOINED_AFTER = ["hub", "tube", "video", "videos", "movie", "movies", "cam", "cams", "chat", "pics", "star", "stars", "site", "sites"]
JOINED_BEFORE = ["free", "best", "live", "teen", "hd", "gay", "amateur", "gratis"]

#: Terms that block a URL only together with other soft terms.
SOFT = {
    ("adult", "en"): ["adult adults", "x", "sex", "nude nudes", "sexy", "erotic erotica", "dating", "singles", "hookup hookups", "fetish"],
    ("adult", "de"): ["erotik", "nackt nackte", "sexkino", "seitensprung"],
    ("adult", "fr"): ["erotique erotiques", "sexe", "coquine coquines"],
    ("adult", "es"): ["erotico eroticos", "sexo", "desnudas desnudos"],
    ("drugs", "en"): ["cheap", "discount", "pill pills", "pharmacy", "meds", "steroids"],
    ("drugs", "de"): ["billig billige", "potenzmittel", "rezeptfrei"],
    ("drugs", "fr"): ["pilules", "sans-ordonnance"],
    ("drugs", "es"): ["pastillas", "sin-receta"],
    ("gambling", "en"): ["casino casinos", "poker", "bet bets betting", "gambling", "slots", "lotto", "win winner winners", "prize prizes", "bonus", "free", "roulette"],
    ("gambling", "de"): ["sportwetten wetten", "gluecksspiel", "gratis"],
    ("gambling", "fr"): ["paris-sportifs", "gratuit gratuits"],
    ("gambling", "es"): ["apuestas", "tragaperras"],
    ("credit", "any"): ["loan loans", "payday", "sofortkredit"],
    ("adverts", "any"): ["ads adserver", "adclick clicktrack", "popup popups", "track tracker tracking"],
    ("spam", "any"): ["spam", "farm", "backlinks"],
    ("piracy", "any"): ["crack cracked cracks", "keygen keygens", "serial serials", "torrent torrents"],
}


def strict_terms() -> list[str]:
    """All strict terms, with the joined forms of each word as forms of one term."""
    joined = [" ".join([word + end for end in JOINED_AFTER] + [start + word for start in JOINED_BEFORE]) for word in JOINED]
    return [term for terms in STRICT.values() for term in terms] + joined


def soft_terms() -> list[str]:
    return [term for terms in SOFT.values() for term in terms]
