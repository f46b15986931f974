"""Reference text for detecting common licences: short notices, standard headers and key clauses."""

from __future__ import annotations

# Maps each SPDX identifier to the names used in licence notices.
LICENSE_NAMES = {
    "MIT": ["the MIT License"],
    "ISC": ["the ISC License"],
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache 2.0 License"],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    "MPL-2.0": ["the Mozilla Public License, Version 2.0"],
    "EPL-2.0": ["the Eclipse Public License, Version 2.0"],
    "GPL-2.0": ["the GNU General Public License, version 2", "the GPLv2"],
    "GPL-3.0": ["the GNU General Public License, version 3", "the GPLv3"],
    "LGPL-2.1": ["the GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3"],
    "AGPL-3.0": ["the GNU Affero General Public License, version 3"],
    "CC0-1.0": ["CC0 1.0 Universal"],
    "CC-BY-4.0": [
        "CC BY 4.0",
        "a Creative Commons Attribution 4.0 International License",
    ],
    "CC-BY-SA-4.0": [
        "CC BY-SA 4.0",
        "a Creative Commons Attribution-ShareAlike 4.0 International License",
    ],
    "CC-BY-NC-4.0": [
        "CC BY-NC 4.0",
        "a Creative Commons Attribution-NonCommercial 4.0 International License",
    ],
    "CC-BY-ND-4.0": [
        "CC BY-ND 4.0",
        "a Creative Commons Attribution-NoDerivatives 4.0 International License",
    ],
    "Unlicense": ["the Unlicense"],
}
NOTICE_FORMATS = (
    "Licensed under {}",
    "Released under {}",
    "This work is licensed under {}",
)

# The variant, version and date in the title of each GNU licence.
GNU = {
    "GPL-2.0": ("", "2", "June 1991"),
    "GPL-3.0": ("", "3", "29 June 2007"),
    "LGPL-2.1": ("Lesser", "2.1", "February 1999"),
    "LGPL-3.0": ("Lesser", "3", "29 June 2007"),
    "AGPL-3.0": ("Affero", "3", "19 November 2007"),
}
GNU_PASSAGES = (
    "GNU {0} General Public License Version {1}, {2}",
    """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {0} General
    Public License as published by the Free Software Foundation, either version {1} of the License, or (at your option)
    any later version.""",
)

BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met: Redistributions of source code must retain the above copyright
    notice, this list of conditions and the following disclaimer. Redistributions in binary form must reproduce the
    above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
    materials provided with the distribution."""
BSD_ENDORSEMENT = """Neither the name of the copyright holder nor the names of its contributors may be used to endorse
    or promote products derived from this software without specific prior written permission."""
BSD_WARRANTY = """This software is provided by the copyright holders and contributors "as is" and any express or implied
    warranties, including, but not limited to, the implied warranties of merchantability and fitness for a particular
    purpose are disclaimed. In no event shall the copyright holder or contributors be liable for any direct, indirect,
    incidental, special, exemplary, or consequential damages"""

LICENSE_PASSAGES = [
    (
        "MIT",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation
        the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
        and to permit persons to whom the Software is furnished to do so, subject to the following conditions:""",
    ),
    (
        "ISC",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    ),
    (
        "Apache-2.0",
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
    ),
    (
        "Apache-2.0",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at""",
    ),
    ("BSD-2-Clause", f"{BSD_CONDITIONS} {BSD_WARRANTY}"),
    ("BSD-3-Clause", f"{BSD_CONDITIONS} {BSD_ENDORSEMENT} {BSD_WARRANTY}"),
    (
        "MPL-2.0",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
        was not distributed with this file, You can obtain one at""",
    ),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    ("LicenseRef-All-Rights-Reserved", "All rights reserved."),
]

TEMPLATES = (
    *(
        (spdx, notice.format(name))
        for spdx, names in LICENSE_NAMES.items()
        for name in names
        for notice in NOTICE_FORMATS
    ),
    *((spdx, f"SPDX-License-Identifier: {spdx}") for spdx in LICENSE_NAMES),
    *(
        (spdx, passage.format(*title))
        for spdx, title in GNU.items()
        for passage in GNU_PASSAGES
    ),
    *LICENSE_PASSAGES,
)
