SELECT asset FROM keys WHERE strpos(asset, 'js/') > 0
