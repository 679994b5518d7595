SELECT repository, filepath FROM selected
