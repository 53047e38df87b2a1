"""Handwritten sample lines typical of configuration files, code and chats. All credentials are fake."""

# (prefix, secret, suffix) tuples for secrets that no base rule detects.
SECRETS = [
    ("pwd: ", "correcthorse", ""),
    ("export DB_PASS=", "Tr0ub4dor&3", "\nexport DB_PORT=5432"),
    ("  passphrase: '", "Winter!2031pine", "'\n  port: 22"),
    ("Server=db;Uid=app;Pwd=", "g7Hq2xLm9", ";"),
    ("smtp_pass = ", "mq4zt81xkd0w", "\n"),
    ("SECRET_KEY = '", "z#9v!k2$q8w@e5r%t1y&u7i*o3p0a6s4", "'\nDEBUG = False"),
    ("aws_secret_access_key = ", "Qm4x/T9vLr2+Zk8HbN1cYw7DfJ0sPe5UaG3iXo6R", "\n"),
    (
        'curl -H "Authorization: Bearer ',
        "9fKx2LpQ7vTz4NbW8cRd1YhJ",
        '" https://api.example',
    ),
    ("Authorization: Basic ", "bWFkZXVwOm5vdHJlYWwxMjM=", "\r\n"),
    ("mongodb://reader:", "Xy7pLq29vb", "@cluster0.example/test"),
    ("git clone https://bot:", "h3Jd8sKq1Zx5", "@git.example/team/app.git"),
    (
        "here is mine, don't share it: ",
        "hf_" + "QxLmTzRvBnKpWsYdJcFgHaUeIoNq7b2K9m",
        " thanks",
    ),
    ('client = Client("', "SG." + "k8Lq2ZxV7nTb4RwY1cHd.Jm5Ps9FgA3eUo6IiX0tN", '")'),
    ("use ", "dop_v1_" + "Zr8k3Lq9Xw2Nv7Tb4Yc1Hd6Jm5Ps0Fg", " for the droplet"),
    ('{"private_key": "', "MIIEvQ7Lk2Zx9RtB4nWc8YdH1pJs5Fg3Ua6Oe0Ii", '"}'),
    ("AccountKey=", "t5Rk8Zq2Lx7Vn4Bw9Yc1Hd6Jm3Ps0Fg+Ua/Oe8IiXq==", ";"),
    (
        "hook: https://hooks.example/services/",
        "T0K2L9/B7X4Q1/8fZq2LxV7nTb4RwY1cHdJm5P",
        "\n",
    ),
    ("credentials => '", "Lk92!xQp#7", "',"),
    ("//registry.example/:_auth=", "Zm9vOmJhcjk4NzZ4eXo=", "\n"),
    ("ENCRYPTION_KEY: ", "7C1E9A4F0B6D2385E7F1A9C04B6D8E23", "\n"),
]
NON_SECRETS = [
    "context.verify_flags |= ssl.VERIFY_X509_STRICT",
    "LANG=zh_CN.gb2312",
    "throw new ArrayIndexOutOfBoundsException(index);",
    "document.getElementsByClassName('row')",
    "from torch.nn.functional import conv2d_transpose_v3",
    "GL_TEXTURE_2D_MULTISAMPLE_ARRAY",
    "items.sort(key=operator.itemgetter(1))",
    "author: Hemingway",
    "pip install numpy-2.1.3-cp312-manylinux2014_aarch64.whl",
    "order SKU-4471-20983345 has shipped",
    "see https://docs.example/guide/2031/getting-started.html",
    "request 3f2504e0-4f89-41d3-9a0c-0305e82c3301 failed at 2031-04-05T10:15:00Z",
    "DB_PASS=changeme",
    "/usr/lib/x86_64-linux-gnu/libcrypto.so.3",
    "org.springframework.beans.factory.NoSuchBeanDefinitionException",
    "mask = 0xFFFFFFFF00000000",
    "primary_key = customer_number",
    "IMG_20310405_101500.jpg",
    "TLS_ECDHE_RSA_WITH_AES_256_GCM_SHA384",
    "auth = settings.AUTH_BACKEND",
]
