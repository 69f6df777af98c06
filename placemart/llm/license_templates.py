"""Templates for common licence notices, using the wording that each licence recommends."""

from typing import NamedTuple

PUBLIC_DOMAIN = "public_domain"
PERMISSIVE = "permissive"
COPYLEFT = "copyleft"
RESTRICTED = "restricted"


class Template(NamedTuple):
    """One variant of a licence notice. ``license`` is the SPDX identifier, if one exists."""

    license: str
    terms: str
    text: str


class _LicenseSpec(NamedTuple):
    """Licence metadata. ``names`` appear after phrases such as "licensed under", and ``address`` is the licence URL."""

    identifier: str
    terms: str
    address: str
    names: tuple[str, ...]


# (identifier suffix, terms, full title) for each Creative Commons licence.
_CREATIVE_COMMONS_KINDS = (
    ("BY", PERMISSIVE, "Attribution"),
    ("BY-NC", RESTRICTED, "Attribution-NonCommercial"),
    ("BY-NC-ND", RESTRICTED, "Attribution-NonCommercial-NoDerivatives"),
    ("BY-NC-SA", RESTRICTED, "Attribution-NonCommercial-ShareAlike"),
    ("BY-ND", RESTRICTED, "Attribution-NoDerivatives"),
    ("BY-SA", COPYLEFT, "Attribution-ShareAlike"),
)


def _creative_commons_license(
    kind: str, terms: str, title: str, version: str
) -> _LicenseSpec:
    title = title if version == "4.0" else title.replace("NoDerivatives", "NoDerivs")
    names = f"CC {kind} {version}", *(
        f"{article} Creative Commons {title} {version}" for article in ("a", "the")
    )
    return _LicenseSpec(
        f"CC-{kind}-{version}",
        terms,
        f"creativecommons.org/licenses/{kind.lower()}/{version}",
        names,
    )


def _gnu_license(kind: str, title: str, version: str) -> _LicenseSpec:
    short_version = version.removesuffix(".0")
    names = (
        f"the GNU {title} Public License, version {short_version}",
        f"the {kind}v{short_version}",
    )
    return _LicenseSpec(
        f"{kind}-{version}",
        COPYLEFT,
        f"gnu.org/licenses/{kind.lower()}-{version}",
        names,
    )


_LICENSES = (
    _LicenseSpec(
        "Apache-2.0",
        PERMISSIVE,
        "apache.org/licenses/LICENSE-2.0",
        (
            "the Apache License, Version 2.0",
            "the Apache 2.0 License",
            "the Apache License 2.0",
        ),
    ),
    _LicenseSpec(
        "BSD-2-Clause",
        PERMISSIVE,
        "opensource.org/licenses/BSD-2-Clause",
        ("the BSD 2-Clause License",),
    ),
    _LicenseSpec(
        "BSD-3-Clause",
        PERMISSIVE,
        "opensource.org/licenses/BSD-3-Clause",
        ("the BSD 3-Clause License",),
    ),
    _LicenseSpec(
        "CC0-1.0",
        PUBLIC_DOMAIN,
        "creativecommons.org/publicdomain/zero/1.0",
        ("CC0 1.0",),
    ),
    _LicenseSpec(
        "ISC", PERMISSIVE, "opensource.org/licenses/ISC", ("the ISC License",)
    ),
    _LicenseSpec(
        "MIT", PERMISSIVE, "opensource.org/licenses/MIT", ("the MIT License",)
    ),
    _LicenseSpec(
        "MPL-2.0", COPYLEFT, "mozilla.org/MPL/2.0", ("the Mozilla Public License 2.0",)
    ),
    _gnu_license("AGPL", "Affero General", "3.0"),
    _gnu_license("GPL", "General", "2.0"),
    _gnu_license("GPL", "General", "3.0"),
    _gnu_license("LGPL", "Lesser General", "2.1"),
    _gnu_license("LGPL", "Lesser General", "3.0"),
    *(
        _creative_commons_license(*kind, version)
        for kind in _CREATIVE_COMMONS_KINDS
        for version in ("2.0", "2.5", "3.0", "4.0")
    ),
)

_HEADERS = (
    Template("All-Rights-Reserved", RESTRICTED, "All rights reserved."),
    Template(
        "BSD",
        PERMISSIVE,
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
    ),
    Template(
        "GPL-2.0",
        COPYLEFT,
        "under the terms of the GNU General Public License as published by the Free Software Foundation; either "
        "version 2 of the License",
    ),
    Template(
        "GPL-3.0",
        COPYLEFT,
        "under the terms of the GNU General Public License as published by the Free Software Foundation, either "
        "version 3 of the License",
    ),
    Template(
        "ISC",
        PERMISSIVE,
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ),
    Template(
        "MIT",
        PERMISSIVE,
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction',
    ),
    Template(
        "MPL-2.0",
        COPYLEFT,
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    Template(
        "Unlicense",
        PUBLIC_DOMAIN,
        "This is free and unencumbered software released into the public domain.",
    ),
)

COMMON_NOTICES = _HEADERS + tuple(
    Template(identifier, terms, text)
    for identifier, terms, url, names in _LICENSES
    for text in (
        *(
            f"{verb} under {name}"
            for name in names
            for verb in ("Licensed", "Released", "Distributed", "Available")
        ),
        f"SPDX-License-Identifier: {identifier}",
        url,
    )
)
