"""Notice phrases used to detect a document's license."""

from typing import NamedTuple


class Notice(NamedTuple):
    """A phrase that identifies the license `label`, matched within an edit distance of `max_edits`."""

    label: str
    phrase: str
    max_edits: int = 0


# The names of the four most common license families.
CORE_NOTICES = (
    Notice("gpl", "gnu general public license", 3),
    Notice("apache", "apache license", 2),
    Notice("cc-by", "cc by"),
    Notice("mit", "mit license", 1),
)
# Additional names, identifiers and boilerplate of public licenses. Each `max_edits` is low enough that the phrase
# cannot match another license's notice or ordinary prose.
NOTICES = (
    *CORE_NOTICES,
    Notice("gpl", "spdx license identifier gpl"),
    Notice("lgpl", "gnu lesser general public license", 3),
    Notice("agpl", "gnu affero general public license", 3),
    Notice("gfdl", "gnu free documentation license", 3),
    Notice("apache", "spdx license identifier apache"),
    Notice("mit", "spdx license identifier mit"),
    Notice("mit", "permission is hereby granted free of charge", 3),
    Notice("bsd", "bsd license"),
    Notice("bsd", "redistribution and use in source and binary forms", 3),
    Notice("mpl", "mozilla public license", 2),
    Notice("epl", "eclipse public license", 2),
    Notice("cc-by", "creative commons attribution", 3),
    Notice("cc-by-sa", "cc by sa"),
    Notice("cc-by-sa", "attribution sharealike", 2),
    Notice("cc-by-nc", "cc by nc"),
    Notice("cc-by-nc", "attribution noncommercial", 2),
    Notice("cc-by-nd", "cc by nd"),
    Notice("cc-by-nd", "attribution noderivatives", 2),
    Notice("cc0", "cc0 1 0"),
    Notice("public-domain", "released into the public domain", 3),
    Notice("all-rights-reserved", "all rights reserved", 1),
    Notice("all-rights-reserved", "alle rechte vorbehalten", 2),
    Notice("all-rights-reserved", "tous droits réservés", 2),
    Notice("all-rights-reserved", "todos los derechos reservados", 2),
)
