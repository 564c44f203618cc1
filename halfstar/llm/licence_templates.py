"""Standard notice templates for common licences, normalised to lowercase words."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """A licence notice and the key phrases that a passage must contain to match it.

    A template without key phrases is a base phrase and requires an exact match.
    """

    label: str
    text: str
    key_phrases: tuple[str, ...] = ()


def _make_notice_template(label: str, text: str, *key_phrases: str) -> Template:
    return Template(label, text, key_phrases or (text,))


def _make_gnu_templates(
    label: str, name: str, version: str
) -> tuple[Template, Template]:
    title = f"gnu {name} public license"
    full_title = f"{title} version {version}"
    long_form = (
        f"under the terms of the {title} as published by the free software foundation "
        f"either version {version} of the license"
    )
    return (
        _make_notice_template(label, f"licensed under the {full_title}", full_title),
        _make_notice_template(
            label, long_form, title, f"version {version} of the license"
        ),
    )


BASE_PHRASES = (
    Template("mit", "under the mit license"),
    Template("apache-2", "apache license version 2"),
    Template("cc-by-nc", "cc by nc"),
)

# Maps each licence label to its tokenised SPDX identifier.
_SPDX_IDENTIFIERS = {
    "mit": "mit",
    "apache-2": "apache 2 0",
    "gpl-2": "gpl 2 0",
    "gpl-3": "gpl 3 0",
    "lgpl-2.1": "lgpl 2 1",
    "lgpl-3": "lgpl 3 0",
    "agpl-3": "agpl 3 0",
    "mpl-2": "mpl 2 0",
    "bsd": "bsd",
    "isc": "isc",
}

TEMPLATES = (
    *BASE_PHRASES,
    _make_notice_template(
        "mit",
        "permission is hereby granted free of charge to any person obtaining a copy of this "
        "software and associated documentation files",
        "permission is hereby granted",
        "any person obtaining",
    ),
    _make_notice_template(
        "apache-2",
        "licensed under the apache license version 2 0 the license you may not use this file "
        "except in compliance with the license",
        "apache license",
        "2 0",
    ),
    *_make_gnu_templates("gpl-2", "general", "2"),
    *_make_gnu_templates("gpl-3", "general", "3"),
    *_make_gnu_templates("lgpl-2.1", "lesser general", "2 1"),
    *_make_gnu_templates("lgpl-3", "lesser general", "3"),
    *_make_gnu_templates("agpl-3", "affero general", "3"),
    _make_notice_template(
        "mpl-2",
        "subject to the terms of the mozilla public license v 2 0",
        "mozilla public license",
        "2 0",
    ),
    _make_notice_template(
        "bsd",
        "redistribution and use in source and binary forms with or without modification are "
        "permitted provided that the following conditions are met",
        "source and binary forms",
        "are permitted",
    ),
    _make_notice_template(
        "isc",
        "permission to use copy modify and or distribute this software for any purpose with or "
        "without fee is hereby granted",
        "with or without fee",
    ),
    _make_notice_template(
        "unlicense",
        "this is free and unencumbered software released into the public domain",
        "unencumbered software",
    ),
    _make_notice_template(
        "cc-by",
        "licensed under a creative commons attribution 4 0 international license",
        "creative commons attribution 4 0",
    ),
    _make_notice_template("cc-by", "cc by 4 0"),
    _make_notice_template("cc-by-nc", "creative commons attribution noncommercial"),
    _make_notice_template("cc-by-nd", "creative commons attribution noderivatives"),
    _make_notice_template("cc-by-nd", "cc by nd"),
    _make_notice_template("cc-by-sa", "creative commons attribution sharealike"),
    _make_notice_template("cc-by-sa", "cc by sa"),
    _make_notice_template("cc0", "cc0 1 0 universal", "cc0 1 0"),
    _make_notice_template("all-rights-reserved", "all rights reserved"),
    *(
        _make_notice_template(label, f"spdx license identifier {spdx_id}")
        for label, spdx_id in _SPDX_IDENTIFIERS.items()
    ),
)
