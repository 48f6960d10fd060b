"""Notice templates for common licenses, labelled with their SPDX identifiers."""

from typing import NamedTuple


class Notice(NamedTuple):
    """A license notice template.

    Notices in the same ``family`` are nearly identical, so only the best match is reported.
    """

    license: str
    text: str
    family: str | None = None


_GNU_HEADER = (
    "free software: you can redistribute it and/or modify it under the terms of the GNU {} Public"
    " License as published by the Free Software Foundation, either version {} of the License"
)
_GNU_LICENSES = (
    ("GPL-2.0", "General", "2"),
    ("GPL-3.0", "General", "3"),
    ("LGPL-2.1", "Lesser General", "2.1"),
    ("LGPL-3.0", "Lesser General", "3"),
    ("AGPL-3.0", "Affero General", "3"),
)
_CREATIVE_COMMONS = (
    ("BY", "Attribution"),
    ("BY-SA", "Attribution-ShareAlike"),
    ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC", "Attribution-NonCommercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
)

NOTICES = (
    Notice("LicenseRef-All-Rights-Reserved", "All rights reserved."),
    Notice("MIT", "under the MIT License"),
    Notice(
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        ' software and associated documentation files (the "Software"), to deal in the Software'
        " without restriction",
    ),
    Notice("Apache-2.0", "Apache License, Version 2.0"),
    Notice("Apache-2.0", "www.apache.org/licenses/LICENSE-2.0"),
    Notice(
        "LicenseRef-BSD",
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met",
    ),
    Notice(
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted, provided that the above copyright notice",
    ),
    Notice(
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    Notice(
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    Notice("CC0-1.0", "CC0 1.0 Universal"),
    *(
        notice
        for spdx_id, variant, version in _GNU_LICENSES
        for notice in (
            Notice(
                spdx_id, f"GNU {variant} Public License, version {version}", "GNU title"
            ),
            Notice(spdx_id, _GNU_HEADER.format(variant, version), "GNU header"),
        )
    ),
    *(
        notice
        for code, title in _CREATIVE_COMMONS
        for notice in (
            Notice(f"CC-{code}-4.0", f"CC {code} 4.0"),
            Notice(f"CC-{code}-4.0", f"Creative Commons {title} 4.0"),
        )
    ),
)
