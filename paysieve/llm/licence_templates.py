"""Licence notice templates, grouped by licence family.

Includes the standard notices and opening sentences of each licence, as well as the short forms
that authors commonly use. A family covers all versions of a licence.
"""

LICENCE_TEMPLATES: dict[str, tuple[str, ...]] = {
    "MIT": (
        "Released under the MIT License.",
        "This project is licensed under the terms of the MIT license.",
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
    ),
    "Apache": (
        "Licensed under the Apache License, Version 2.0.",
        "Distributed under the Apache 2.0 license.",
        "SPDX-License-Identifier: Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License.",
        "Licensed to the Apache Software Foundation (ASF) under one or more contributor license "
        "agreements.",
    ),
    "BSD": (
        "Released under the BSD License.",
        "Licensed under the BSD 3-Clause License.",
        "SPDX-License-Identifier: BSD-2-Clause",
        "Use of this source code is governed by a BSD-style license",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met:",
    ),
    "ISC": (
        "Licensed under the ISC License.",
        "SPDX-License-Identifier: ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    "GPL": (
        "Licensed under the GNU General Public License, version 3.",
        "Released under the GNU General Public License, version 2.",
        "Distributed under the GPL license.",
        "SPDX-License-Identifier: GPL-3.0",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation",
    ),
    "LGPL": (
        "Licensed under the GNU Lesser General Public License, version 3.",
        "Released under the GNU Library General Public License, version 2.",
        "Distributed under the LGPL license.",
        "SPDX-License-Identifier: LGPL-3.0",
        "This library is free software; you can redistribute it and/or modify it under the terms "
        "of the GNU Lesser General Public License as published by the Free Software Foundation",
    ),
    "AGPL": (
        "Licensed under the GNU Affero General Public License, version 3.",
        "Distributed under the AGPL license.",
        "SPDX-License-Identifier: AGPL-3.0",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU Affero General Public License as published by the Free Software Foundation",
    ),
    "MPL": (
        "Licensed under the Mozilla Public License, version 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    "CC-BY": (
        "Licensed under CC BY 4.0.",
        "Available under a CC BY 3.0 license.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ),
    "CC-BY-SA": (
        "Licensed under CC BY-SA 4.0.",
        "Available under a CC BY-SA 3.0 license.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International "
        "License.",
    ),
    "CC-BY-NC": (
        "Licensed under CC BY-NC 4.0.",
        "Available under a CC BY-NC 3.0 license.",
        "Licensed under CC BY-NC-SA 4.0.",
        "Licensed under CC BY-NC-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 "
        "International License.",
    ),
    "CC-BY-ND": (
        "Licensed under CC BY-ND 4.0.",
        "Available under a CC BY-ND 3.0 license.",
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 "
        "International License.",
    ),
    "public-domain": (
        "This work is dedicated to the public domain.",
        "Released under CC0 1.0 Universal.",
        "This is free and unencumbered software released into the public domain.",
    ),
    "all-rights-reserved": (
        "All rights reserved.",
        "No part of this publication may be reproduced without prior written permission.",
        "Unauthorized copying of this file is strictly prohibited.",
    ),
}

# Sentences that share vocabulary with licence notices but grant none of the licences above.
HARD_NEGATIVES = (
    "The dentist was licensed under the laws of the state.",
    "The museum is open to the general public, free of charge.",
    "She studied at MIT before she got her license to teach.",
    "The server runs Apache, version 2.0.",
    "All seats are reserved, and human rights are for all.",
    "He was released under the terms of the agreement.",
    "This work is part of an international project on creative software.",
    "The foundation published version 3 of this program in binary and source forms.",
    "Any person may use the public library without prior permission.",
    "The gnu is an antelope, and the commons are public land.",
    "This software is licensed under the terms of a separate license.",
    "Mozilla released version 4.0 of the file.",
)
