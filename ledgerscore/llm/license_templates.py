"""Text templates for common licenses, as (SPDX identifier, text) pairs."""

from __future__ import annotations

# License names as they appear in one-line statements such as "Released under the MIT License".
LICENSE_NAMES = {
    "AGPL-3.0": ("GNU Affero General Public License, version 3", "AGPLv3"),
    "Apache-2.0": (
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Apache 2.0 License",
    ),
    "BSD-2-Clause": ("BSD 2-Clause License",),
    "BSD-3-Clause": ("BSD 3-Clause License",),
    "EPL-2.0": ("Eclipse Public License 2.0",),
    "GPL-2.0": ("GNU General Public License, version 2", "GPLv2"),
    "GPL-3.0": ("GNU General Public License, version 3", "GPLv3"),
    "ISC": ("ISC License",),
    "LGPL-2.1": ("GNU Lesser General Public License, version 2.1",),
    "LGPL-3.0": ("GNU Lesser General Public License, version 3", "LGPLv3"),
    "MIT": ("MIT License",),
    "MPL-2.0": ("Mozilla Public License 2.0",),
}

# Creative Commons license terms, and the combinations and versions in use.
CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
CREATIVE_COMMONS = ("BY", "BY-NC", "BY-NC-ND", "BY-NC-SA", "BY-ND", "BY-SA")
CREATIVE_COMMONS_VERSIONS = ("2.0", "2.5", "3.0", "4.0")

_GNU_NOTICE = """free software: you can redistribute it and/or modify it under the terms of the GNU {} Public License
    as published by the Free Software Foundation, either version {} of the License, or (at your option) any later
    version."""
_BSD_CLAUSES = """Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met: 1. Redistributions of source code must retain the above
    copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must
    reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation
    and/or other materials provided with the distribution."""

# The grant clause of each license, or of its standard file header.
LICENSE_NOTICES = {
    "AGPL-3.0": _GNU_NOTICE.format("Affero General", "3"),
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
        in compliance with the License. You may obtain a copy of the License at""",
    "BSD-2-Clause": _BSD_CLAUSES,
    "BSD-3-Clause": f"""{_BSD_CLAUSES} 3. Neither the name of the copyright holder nor the names of its contributors
        may be used to endorse or promote products derived from this software without specific prior written
        permission.""",
    "CC0-1.0": "CC0 1.0 Universal",
    "GPL-2.0": _GNU_NOTICE.format("General", "2"),
    "GPL-3.0": _GNU_NOTICE.format("General", "3"),
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
        is hereby granted, provided that the above copyright notice and this permission notice appear in all
        copies.""",
    "LGPL-2.1": _GNU_NOTICE.format("Lesser General", "2.1"),
    "LGPL-3.0": _GNU_NOTICE.format("Lesser General", "3"),
    "LicenseRef-All-Rights-Reserved": "All rights reserved.",
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
        copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
        following conditions:""",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
}


def build_standard_templates() -> list[tuple[str, str]]:
    """Build templates for all license notices, one-line statements and SPDX tags."""
    templates = list(LICENSE_NOTICES.items())
    templates += [
        (spdx, f"under the {name}")
        for spdx, names in LICENSE_NAMES.items()
        for name in names
    ]
    templates += [(spdx, f"SPDX-License-Identifier: {spdx}") for spdx in LICENSE_NAMES]
    for code in CREATIVE_COMMONS:
        full_name = "-".join(CREATIVE_COMMONS_TERMS[term] for term in code.split("-"))
        for version in CREATIVE_COMMONS_VERSIONS:
            variants = (
                f"CC {code} {version}",
                f"Creative Commons {full_name} {version}",
            )
            templates += [(f"CC-{code}-{version}", variant) for variant in variants]
    return templates
