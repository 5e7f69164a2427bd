"""Default training and calibration data for the licence classifier."""

# Standard notices and opening clauses that apply a public licence to a work, keyed by licence family.
NOTICES = {
    "Apache": [
        "Licensed under the Apache License, Version 2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License.",
        "Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements.",
        "Distributed under the Apache 2.0 license",
        "SPDX-License-Identifier: Apache-2.0",
        "License: Apache",
    ],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        "Licensed under the BSD 3-Clause License",
        "Released under the BSD License",
        "SPDX-License-Identifier: BSD-2-Clause",
        "License: BSD",
    ],
    "CC-BY": [
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Licensed under CC BY 4.0",
        "SPDX-License-Identifier: CC-BY-4.0",
    ],
    "CC-BY-NC": [
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International "
        "License.",
        "This work is licensed under a Creative Commons Attribution-Non-Commercial 4.0 International License.",
        "Licensed under CC BY-NC 4.0",
        "Licensed under CC BY-NC-SA 4.0",
        "Licensed under CC BY-NC-ND 4.0",
    ],
    "CC-BY-ND": [
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
        "Licensed under CC BY-ND 4.0",
    ],
    "CC-BY-SA": [
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "Text is available under the Creative Commons Attribution-ShareAlike License",
        "Licensed under CC BY-SA 4.0",
    ],
    "GPL": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation",
        "Licensed under the GNU General Public License",
        "Licensed under the GNU Affero General Public License",
        "Released under the GNU GPL, version 3",
        "SPDX-License-Identifier: GPL-3.0",
        "License: GPL",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
        "Licensed under the ISC License",
        "SPDX-License-Identifier: ISC",
        "License: ISC",
    ],
    "LGPL": [
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation",
        "Licensed under the GNU Lesser General Public License",
        "SPDX-License-Identifier: LGPL-2.1",
        "License: LGPL",
    ],
    "MIT": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction',
        "Licensed under the MIT License",
        "Released under the MIT License",
        "Distributed under the terms of the MIT license",
        "SPDX-License-Identifier: MIT",
        "License: MIT",
    ],
    "MPL": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License",
        "SPDX-License-Identifier: MPL-2.0",
        "License: MPL",
    ],
    "Proprietary": [
        "All rights reserved",
        "Unauthorized copying of this file, via any medium, is strictly prohibited.",
        "No part of this publication may be reproduced without the prior written permission of the publisher.",
    ],
    "Public-Domain": [
        "This is free and unencumbered software released into the public domain.",
        "This work is dedicated to the public domain under CC0 1.0",
        "SPDX-License-Identifier: CC0-1.0",
    ],
}

# Sentences that share vocabulary with the notices but apply none of the licences above.
HARD_NEGATIVES = [
    "Licensed under the terms of your agreement with the vendor",
    "This work is licensed under a custom license, version 2.0",
    "Released under the Artistic License",
    "Distributed under the Boost Software License, Version 1.0",
    "Licensed under the Eclipse Public License",
    "SPDX-License-Identifier: Zlib",
    "License: none",
    "You need a license to fish in this river.",
    "The prisoner was released under the terms of the agreement.",
    "All seats are reserved, and the rights of all passengers are the same.",
    "The library is free and open to the general public.",
    "The study was published by a foundation at MIT.",
    "The Apache server was released as version 2.0.",
    "Permission was granted to use the commons for any creative purpose.",
    "The gnu is a large antelope.",
]

# Verbs that a notice uses to apply its licence, and the negations that can precede them.
LICENSING_VERBS = (
    "available dedicated distributed governed licensed released subject".split()
)
NEGATIONS = ["not", "never", "no longer", "isn't", "aren't"]
# Subjects that can precede any notice starting with a verb, so they carry no signal about the family.
SUBJECTS = ["This work is", "This software is"]

# Held-out examples, never trained on, used to calibrate the classifier's confidence on unseen text.
CALIBRATION_EXAMPLES = {
    "The examples are made available under the Apache License 2.0.": "Apache",
    "Apache License, Version 2.0, January 2004": "Apache",
    "This package is distributed under a BSD license.": "BSD",
    "Except where noted, content is licensed under CC BY 3.0.": "CC-BY",
    "Shared under a Creative Commons Attribution-NonCommercial 3.0 License": "CC-BY-NC",
    "The report is released under CC BY-ND 2.0.": "CC-BY-ND",
    "Maps are available under CC BY-SA 2.0.": "CC-BY-SA",
    "You may copy it under the terms of the GNU General Public License, version 2.": "GPL",
    "The tool is released under the ISC license.": "ISC",
    "Distributed under the GNU Lesser General Public License, version 2.1": "LGPL",
    "The theme is available under the MIT License.": "MIT",
    "These files are released under the Mozilla Public License 2.0.": "MPL",
    "Copyright by the authors, all rights reserved worldwide.": "Proprietary",
    "The data is released into the public domain under CC0.": "Public-Domain",
    "The logo is not available under the Apache License.": "unknown",
    "This module is no longer licensed under the GNU General Public License.": "unknown",
    "Released under the Open Font License": "unknown",
    "Licensed under the Server Side Public License, version 1": "unknown",
    "The pub is licensed to sell wine under the new rules.": "unknown",
    "The general public has free use of the software in the library.": "unknown",
    "She reserved all the rooms on the right.": "unknown",
}
