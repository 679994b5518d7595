SELECT asset FROM keys
