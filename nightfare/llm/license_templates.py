"""Notice templates for common licenses."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A notice template for a ``license``. A match must contain the ``key`` phrase word for word."""

    license: str
    key: str
    wording: str


# License family, full title, and the date in each version's heading.
_GNU_LICENSES = (
    ("GPL", "GNU General Public License", {"2": "June 1991", "3": "29 June 2007"}),
    (
        "LGPL",
        "GNU Lesser General Public License",
        {"2.1": "February 1999", "3": "29 June 2007"},
    ),
    ("AGPL", "GNU Affero General Public License", {"3": "19 November 2007"}),
)
_CREATIVE_COMMONS_VERSIONS = {
    "2.0": "Generic",
    "2.5": "Generic",
    "3.0": "Unported",
    "4.0": "International",
}
_CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}


def _build_gnu_templates(
    family: str, title: str, version: str, release_date: str
) -> list[LicenseTemplate]:
    spdx_id = f"{family}-{float(version)}"
    short_key = f"{title}, version {version}"
    full_key = f"{title} as published by the Free Software Foundation, either version {version}"
    header = (
        "This program is free software: you can redistribute it and/or modify it under the terms "
        f"of the {full_key} of the License, or (at your option) any later version."
    )
    return [
        LicenseTemplate(spdx_id, short_key, f"Licensed under the {short_key}."),
        LicenseTemplate(spdx_id, full_key, header),
        LicenseTemplate(
            spdx_id, f"{short_key}, {release_date}", f"{short_key}, {release_date}"
        ),
    ]


def _build_creative_commons_templates(
    code: str, title: str, version: str, scope: str
) -> list[LicenseTemplate]:
    title = title if version == "4.0" else title.replace("NoDerivatives", "NoDerivs")
    spdx_id = f"CC-{code}-{version}"
    short_key = f"CC {code} {version}"
    full_key = f"Creative Commons {title} {version}"
    return [
        LicenseTemplate(spdx_id, short_key, f"Licensed under {short_key}."),
        LicenseTemplate(
            spdx_id, full_key, f"Licensed under a {full_key} {scope} License."
        ),
    ]


# Official or customary notices for each license, labeled by SPDX identifier.
_NOTICE_TEMPLATES = (
    LicenseTemplate(
        "All-Rights-Reserved", "All rights reserved", "All rights reserved."
    ),
    LicenseTemplate("MIT", "MIT License", "Released under the MIT License."),
    LicenseTemplate("MIT", "MIT License", "Licensed under the MIT License."),
    LicenseTemplate(
        "MIT",
        "Permission is hereby granted, free of charge",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    LicenseTemplate(
        "Apache-2.0",
        "Apache License, Version 2.0",
        "Licensed under the Apache License, Version 2.0.",
    ),
    LicenseTemplate(
        "Apache-2.0",
        "Apache License, Version 2.0, January 2004",
        "Apache License, Version 2.0, January 2004",
    ),
    LicenseTemplate(
        "BSD-2-Clause", "BSD 2-Clause", "Licensed under the BSD 2-Clause License."
    ),
    LicenseTemplate(
        "BSD-2-Clause",
        "with or without modification, are permitted",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met.",
    ),
    LicenseTemplate(
        "BSD-3-Clause", "BSD 3-Clause", "Licensed under the BSD 3-Clause License."
    ),
    LicenseTemplate(
        "BSD-3-Clause",
        "to endorse or promote products",
        "Neither the name of the copyright holder nor the names of its contributors may be used to "
        "endorse or promote products derived from this software without specific prior written "
        "permission.",
    ),
    LicenseTemplate(
        "ISC",
        "for any purpose with or without fee",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies.",
    ),
    LicenseTemplate(
        "MPL-2.0",
        "Mozilla Public License, v. 2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    LicenseTemplate(
        "Unlicense",
        "free and unencumbered",
        "This is free and unencumbered software released into the public domain.",
    ),
    LicenseTemplate(
        "CC0-1.0", "CC0 1.0", "Dedicated to the public domain under CC0 1.0."
    ),
    *(
        template
        for family, title, versions in _GNU_LICENSES
        for version, release_date in versions.items()
        for template in _build_gnu_templates(family, title, version, release_date)
    ),
    *(
        template
        for code, title in _CREATIVE_COMMONS_TERMS.items()
        for version, scope in _CREATIVE_COMMONS_VERSIONS.items()
        for template in _build_creative_commons_templates(code, title, version, scope)
    ),
)
_SPDX_LICENSE_IDS = dict.fromkeys(
    template.license for template in _NOTICE_TEMPLATES[1:]
)
TEMPLATES = (
    *_NOTICE_TEMPLATES,
    *(
        LicenseTemplate(spdx_id, spdx_id, f"SPDX-License-Identifier: {spdx_id}")
        for spdx_id in _SPDX_LICENSE_IDS
    ),
)

# Maps a license to the base license that it extends with an additional clause.
BASE_LICENSES = {"BSD-3-Clause": "BSD-2-Clause"}

# Every template above contains at least one of these keywords.
LICENSE_KEYWORD_PATTERN = (
    r"licen[cs]|rights\W+reserved|permission|redistribution|public\W+domain|cc\W+by"
    r"|creative\W+commons"
)
