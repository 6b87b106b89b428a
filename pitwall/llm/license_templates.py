"""Notice templates for detecting common licenses, keyed by SPDX identifier."""

_MIT = """
    Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
    documentation files (the "Software"), to deal in the Software without restriction, including without
    limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
    Software, and to permit persons to whom the Software is furnished to do so, subject to the following
    conditions: The above copyright notice and this permission notice shall be included in all copies or
    substantial portions of the Software.
"""
_ISC = """
    Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
    granted, provided that the above copyright notice and this permission notice appear in all copies.
"""
_APACHE = """
    Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
    with the License. You may obtain a copy of the License at
"""
_BSD = """
    Redistribution and use in source and binary forms, with or without modification, are permitted provided that
    the following conditions are met: Redistributions of source code must retain the above copyright notice, this
    list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above
    copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
    materials provided with the distribution.
"""
_BSD_THIRD_CLAUSE = """
    Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
    products derived from this software without specific prior written permission.
"""
_MOZILLA = "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."
_UNLICENSE = "This is free and unencumbered software released into the public domain."
_GNU = """
    free software: you can redistribute it and/or modify it under the terms of the GNU {name} as published by the
    Free Software Foundation, either version {version} of the License
"""

_GNU_LICENSES = {
    "GPL": ("General Public License", ["2.0", "3.0"]),
    "LGPL": ("Lesser General Public License", ["2.1", "3.0"]),
    "AGPL": ("Affero General Public License", ["3.0"]),
}
_CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

TEMPLATES: dict[str, list[str]] = {
    "MIT": [_MIT, "under the MIT License", "under the terms of the MIT License"],
    "ISC": [_ISC, "under the ISC License"],
    "Apache-2.0": [
        _APACHE,
        "Apache License, Version 2.0",
        "under the Apache 2.0 License",
    ],
    "BSD-2-Clause": [_BSD, "under the BSD 2-Clause License"],
    "BSD-3-Clause": [_BSD + _BSD_THIRD_CLAUSE, "under the BSD 3-Clause License"],
    "MPL-2.0": [_MOZILLA, "Mozilla Public License, Version 2.0"],
    "Unlicense": [_UNLICENSE],
    "CC0-1.0": ["CC0 1.0 Universal Public Domain Dedication", "licensed under CC0 1.0"],
    **{
        f"{family}-{version}": [
            _GNU.format(name=name, version=version),
            f"GNU {name}, version {version}",
        ]
        for family, (name, versions) in _GNU_LICENSES.items()
        for version in versions
    },
    **{
        f"CC-{code}-{version}": [
            f"licensed under CC {code} {version}",
            f"Creative Commons {terms} {version}",
        ]
        for code, terms in _CREATIVE_COMMONS_TERMS.items()
        for version in ("3.0", "4.0")
    },
}
TEMPLATES = {
    name: [*variants, f"SPDX-License-Identifier: {name}"]
    for name, variants in TEMPLATES.items()
}
TEMPLATES["LicenseRef-All-Rights-Reserved"] = ["All rights reserved"]
