SELECT object_key, pos, e ->> 'adult' AS sent, adult FROM decoded WHERE origin = 'stored' AND film
